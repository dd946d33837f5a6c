"""The trade log as storage: a Kafka topic, or offline a Parquet table with the same columns.

Offline, a log is a folder of Parquet files with Spark's Kafka record columns
``key, value, topic, partition, offset, timestamp``.  Appending assigns
partitions and offsets the way a broker would (unique and growing within a
partition) and commits the files in one job, which is the flush: nothing is
visible until the job commits, and a failed job leaves nothing behind.

When a Kafka broker is configured (``bootstrap`` is given) and Spark's Kafka
connector is on the classpath, the same messages are written with
``df.write.format("kafka")``; the broker then assigns partitions and offsets
itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from tickbars.operators import log as log_ops
from tickbars.schemas import LOG_RECORD
from tickbars.sources.tables import path_exists

MESSAGE_COLUMNS = ["key", "value", "topic", "partition", "offset"]


def read_log(spark: SparkSession, path: str) -> DataFrame | None:
    """The log table at ``path`` with the declared record schema, or None when there is none yet."""
    try:
        return spark.read.schema(LOG_RECORD).parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def append(
    messages: DataFrame,
    path: str,
    topic: str,
    partitions: int,
    keyed: bool = False,
) -> DataFrame:
    """Append ``messages`` (``key``, ``value``; keyed ones already ordered) to the log table at ``path``.

    Returns the per-partition report of this append: rows offered, rows
    written (read back from the committed table) and the offset range.
    """
    spark = messages.sparkSession
    existing = read_log(spark, path) if path_exists(spark, path) else None
    base = log_ops.next_offsets(existing, topic) if existing is not None else None
    msgs = messages.withColumn("topic", F.lit(topic))
    placed = log_ops.assign_offsets(msgs, base, partitions, partition_col="partition" if keyed else None)
    out = placed.select(
        F.col("key").cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
        "topic",
        F.col("partition").cast("int").alias("partition"),
        F.col("offset").cast("long").alias("offset"),
        F.current_timestamp().alias("timestamp"),
    )
    out.write.mode("append").parquet(path)
    return append_report(spark, path, topic, base, placed)


def append_report(spark: SparkSession, path: str, topic: str, base: DataFrame | None, offered: DataFrame) -> DataFrame:
    """Per partition of ``topic``: rows offered, rows written since ``base`` and their offset range."""
    written = log_ops.topic_rows(read_log(spark, path), topic)
    if base is not None:
        written = written.join(base, "partition", "left").where(
            F.col("offset") >= F.coalesce(F.col("next_offset"), F.lit(0))
        )
    per_partition = written.groupBy("partition").agg(
        F.count(F.lit(1)).alias("written"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
    )
    # ``offered`` holds the numbered messages, stored before they were written.
    counts = offered.groupBy("partition").agg(F.count(F.lit(1)).alias("offered"))
    return counts.join(per_partition, "partition", "left").select(
        "partition", "offered", F.coalesce("written", F.lit(0)).alias("written"), "first_offset", "last_offset"
    )


def write_kafka(messages: DataFrame, bootstrap: str, topic: str, client_id: str | None = None) -> None:
    """Publish ``key``/``value`` messages to a Kafka topic; the broker assigns partitions and offsets."""
    writer = messages.select("key", "value").write.format("kafka").option("kafka.bootstrap.servers", bootstrap)
    if client_id:
        writer = writer.option("kafka.client.id", client_id)
    writer.option("topic", topic).save()


def read_kafka(spark: SparkSession, bootstrap: str, topic: str, stream: bool = False) -> DataFrame:
    """A Kafka topic from its earliest offset, with Spark's Kafka record columns."""
    reader = spark.readStream if stream else spark.read
    df = (
        reader.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
    )
    if not stream:
        df = df.option("endingOffsets", "latest")
    return df.load().select(*[f.name for f in LOG_RECORD.fields])
