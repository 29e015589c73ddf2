"""A log of message records in files, and the relay that turns it into lines for the live jobs.

The log stands in for a message topic where no broker runs. Records of one key share a partition, and each
record has an offset that no other has. The relay reads the log as a stream: it goes on from the offsets that
its last run stored, and the file sink counts a repeated micro-batch once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from enrolflow.operators.ids import row_numbers
from enrolflow.session import path_exists

LOG_SCHEMA = "offset bigint, at timestamp, topic string, key binary, value binary, partition int"


def append_records(records: DataFrame, log_dir: str, partitions: int = 8) -> None:
    """Append records (topic, key, value) to the log; one writer at a time. Those without a key go by their value."""
    spark, start = records.sparkSession, 0
    if path_exists(spark, log_dir):
        start = (spark.read.schema(LOG_SCHEMA).parquet(log_dir).agg(F.max("offset")).first()[0] or 0) + 1
    numbered = row_numbers(records, ["key", "value"], out="offset", start=start)
    partition = F.pmod(F.xxhash64(F.coalesce("key", "value")), F.lit(partitions)).cast("int")
    rows = numbered.select(F.col("offset").cast("bigint").alias("offset"), F.current_timestamp().alias("at"), "topic", "key", "value", partition.alias("partition"))
    rows.write.mode("append").partitionBy("partition").parquet(log_dir)


def relay_records(spark: SparkSession, log_dir: str, target: str, max_files_per_trigger: int = 256) -> tuple[DataFrame, DataFrame]:
    """Relay what the log has beyond the last run; return all records kept and all dropped so far.

    A record is kept if neither its key nor its value is NULL or empty: ``(user_id, course_id)`` as text,
    unchanged. The folder ``target/lines`` holds it as a line (``line_id``, ``received_at``, ``line``) that
    the live jobs read. Dropped records come with their offset, key and value.
    """
    log = spark.readStream.schema(LOG_SCHEMA).option("maxFilesPerTrigger", max_files_per_trigger).parquet(log_dir)
    usable = F.coalesce((F.length("key") > 0) & (F.length("value") > 0), F.lit(False))
    result = F.struct(F.col("key").cast("string").alias("user_id"), F.col("value").cast("string").alias("course_id"))
    lines = log.select(
        F.col("offset").alias("line_id"), F.col("at").alias("received_at"), F.when(usable, F.to_json(F.struct(result.alias("result")))).alias("line"),
        F.when(usable, result).alias("record"), "key", "value")
    query = (
        lines.writeStream.format("parquet").option("checkpointLocation", f"{target}/checkpoint")
        .trigger(availableNow=True).start(f"{target}/lines")
    )
    query.awaitTermination()
    relayed = spark.read.schema(lines.schema).parquet(f"{target}/lines")
    return relayed.where("record is not null").select("record.*"), relayed.where("record is null").select(F.col("line_id").alias("offset"), "key", "value")
