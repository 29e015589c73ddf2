"""The page-view stream: reading, unwrapping the JSON envelope, id encoding.

Each forwarded view is one JSON line ``{"result": {"user_id", "course_id"}}``
with a ``line_id`` that increases with arrival.  The functions here are plain
column expressions, so they work the same on a streaming DataFrame and on a
batch replay of the same lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from enrolflow.functions.text import strict_json
from enrolflow.session import path_exists
from enrolflow.sources import schemas

# Envelope of a forwarded view; key order and extra fields are ignored.
ENVELOPE = T.StructType(
    [
        T.StructField(
            "result",
            T.StructType(
                [
                    T.StructField("user_id", T.StringType()),
                    T.StructField("course_id", T.StringType()),
                ]
            ),
        )
    ]
)


def stream_source_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts.

    The source watches a folder (or a glob); a single file is given as a
    glob that matches only that file.
    """
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(jpath) and fs.getFileStatus(jpath).isFile():
        return f"{path[:-1]}[{path[-1]}]"
    return path


def file_edition(spark: SparkSession, path: str, record: str) -> int:
    """The number of times that files of ``path`` were replaced since they were first recorded.

    The file source takes a file name for read once it has seen it. So the size and time of each file are
    kept at ``record``, and when one of them differs, the next edition begins.
    """
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files, now = fs.listFiles(root, True) if fs.exists(root) else None, {}
    while files is not None and files.hasNext():
        st = files.next()
        if not st.getPath().getName().startswith(("_", ".")):
            now[st.getPath().toString()] = f"{st.getLen()}:{st.getModificationTime()}"
    schema = "edition int, file string, stamp string"
    seen = spark.read.schema(schema).parquet(record).collect() if path_exists(spark, record) else []  # a row a file
    edition = max((r["edition"] for r in seen), default=0)
    known = {r["file"]: r["stamp"] for r in seen if r["edition"] == edition}
    if any(known.get(f, stamp) != stamp for f, stamp in now.items()):
        edition, known = edition + 1, {}
    new = [(edition, f, stamp) for f, stamp in now.items() if f not in known]
    if new:
        spark.createDataFrame(new, schema).coalesce(1).write.mode("append").parquet(record)
    return edition


def read_lines(spark: SparkSession, path: str, fmt: str = "parquet", max_files_per_trigger: int | None = None,
               options: dict[str, str] | None = None) -> DataFrame:
    """Stream the raw lines (``line_id``, ``received_at``, ``line``) with an explicit schema.

    ``fmt='kafka'`` reads a topic instead (the connector must be on the
    classpath); records are turned into the same three columns, using the
    offset as ``line_id`` and the value as ``line``.
    """
    reader = spark.readStream.format(fmt)
    if fmt == "kafka":
        raw = reader.options(**{"startingOffsets": "earliest", **(options or {})}).load()
        return raw.select(
            F.col("offset").alias("line_id"),
            F.col("timestamp").alias("received_at"),
            F.col("value").cast("string").alias("line"),
        )
    reader = reader.schema(schemas.TABLES["interact_lines"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if options:
        reader = reader.options(**options)
    return reader.load(stream_source_path(spark, path))


def parse_events(lines: DataFrame) -> DataFrame:
    """``(line_id, user_id, course_id)`` for every line with two usable ids.

    Unparseable, empty and NULL lines, and lines whose ids are missing, NULL
    or blank, are dropped.  Ids are trimmed; their case is kept.
    """
    env = strict_json("line", ENVELOPE.simpleString())
    # Taken from a list of one, a parsed line is made once, not again for each condition on its fields.
    parsed = lines.select("line_id", F.explode(F.array(env)).alias("_e"))
    user = F.trim(F.col("_e.result.user_id"))
    course = F.trim(F.col("_e.result.course_id"))
    out = parsed.select("line_id", user.alias("user_id"), course.alias("course_id"))
    return out.where(
        F.col("user_id").isNotNull() & (F.col("user_id") != "")
        & F.col("course_id").isNotNull() & (F.col("course_id") != "")
    )


def encode_events(events: DataFrame, user_dictionary: DataFrame, course_dictionary: DataFrame) -> DataFrame:
    """Attach the batch user index and course token (index + 1); NULL when unknown.

    ``known`` is true only when both ids are found.  Unknown ids never map to
    a real index or to the padding token.
    """
    users = user_dictionary.select(F.col("org_id").alias("user_id"), F.col("remap_id").alias("user_index"))
    courses = course_dictionary.select(
        F.col("org_id").alias("course_id"), (F.col("remap_id") + 1).alias("token")
    )
    out = events.join(users, "user_id", "left").join(courses, "course_id", "left")
    known = F.col("user_index").isNotNull() & F.col("token").isNotNull()
    return out.select("line_id", "user_id", "course_id", "user_index", "token", known.alias("known"))


def with_tokens(events: DataFrame, course_dictionary: DataFrame) -> DataFrame:
    """Attach the course token (index + 1, NULL when unknown) by a catalog-sized lookup."""
    courses = course_dictionary.select(
        F.col("org_id").alias("course_id"), (F.col("remap_id") + 1).alias("token")
    )
    return events.join(courses, "course_id", "left").select(
        "line_id", "user_id", "course_id", "token"
    )
