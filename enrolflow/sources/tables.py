"""Reading tables with explicit schemas.

``read_table`` is the single entry point for batch scans: Parquet by default,
or any Spark source (CSV with a header, headerless delimited text, JSON lines)
with the schema given up front, so a scan never infers types and projection
and filter pushdown reach the files.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from enrolflow.functions.text import strict_json
from enrolflow.sources import schemas


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None = None,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Full scan of one table with an explicit schema."""
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    if options:
        reader = reader.options(**options)
    return reader.load(path)


def read_named(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` of a folder of Parquet tables with its known schema."""
    return read_table(spark, table_path(data_dir, name), schemas.TABLES.get(name))


# Quotes are doubled inside quoted values, which may hold line breaks; blanks at the ends belong to the value.
# A file with line breaks in its values cannot be split, so exports should come as many files.
QUOTED = {"multiLine": "true", "escape": '"', "lineSep": "\n"}


def _typed(df: DataFrame, schema: T.StructType) -> DataFrame:
    return df.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema.fields])


def _texts(schema: T.StructType) -> T.StructType:
    return T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """CSV with a header; a value that does not fit its type is NULL."""
    return _typed(read_table(spark, path, _texts(schema), "csv", {"header": "true", **QUOTED}), schema)


def read_delimited(spark: SparkSession, path: str, schema: T.StructType, sep: str = "\t") -> DataFrame:
    """Delimited text without a header, columns by position."""
    return _typed(read_table(spark, path, _texts(schema), "csv", {"sep": sep, "header": "false", **QUOTED}), schema)


def read_jsonl(spark: SparkSession, path: str, schema: T.StructType) -> tuple[DataFrame, DataFrame]:
    """JSON lines: the rows, and the lines (``line``) that are no whole JSON object.

    A missing key is NULL; blank lines are neither.
    """
    lines = spark.read.text(path).where(F.trim("value") != "").withColumn("row", strict_json("value", schema.simpleString()))
    return lines.where("row is not null").select("row.*"), lines.where("row is null").select(F.col("value").alias("line"))


def read_text_fields(spark: SparkSession, path: str, positions: dict[str, int], sep: str = "\t") -> DataFrame:
    """Split raw lines on the text ``sep`` and keep chosen 0-based positions as named columns."""
    parts = F.split(F.col("value"), re.escape(sep))
    return spark.read.text(path).select(
        *[F.try_element_at(parts, F.lit(pos + 1)).alias(name) for name, pos in positions.items()]
    )
