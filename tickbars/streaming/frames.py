"""Streaming over landed feed frames: de-duplication and ingest onto the trade log.

Ingest keeps no state: every micro-batch is judged, its rejects written to the
quarantine and its accepted trades appended to the log, all inside one
``foreachBatch`` call keyed by the batch id.  The log append is made
idempotent per batch: a batch's messages are written to their own folder
``batch=N`` of the log table, replaced wholesale if the batch is replayed
after a failure, so a restart never loses or repeats a trade.  Each batch also
stores the next free offset of every partition, which is all that the next one reads.

De-duplication compares each batch with the recent landings that the batch before
handed on, bounded by a watermark on landing time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickbars.functions import avro
from tickbars.operators import feed
from tickbars.operators import log as log_ops
from tickbars.schemas import FRAME, TRADE_FIELDS
from tickbars.streaming.live import finish

# ---------------------------------------------------------------- de-duplication

LANDED = "frame_id long, text binary, received_at timestamp"


def _dedup_batch(output: str, landed: str, window_ms: int):
    window_us = F.lit(window_ms * 1000)

    def write(frames: DataFrame, batch_id: int) -> None:
        spark = frames.sparkSession
        frames = frames.select(*FRAME.fieldNames())
        named = frames.where("frame_id is not null").withColumn("text", F.unhex(F.sha2("value", 256)))
        before = spark.createDataFrame([], LANDED)
        if batch_id:
            before = spark.read.schema(LANDED).parquet(f"{landed}/batch={batch_id - 1}")
        both = named.withColumn("new", F.lit(True)).unionByName(before.withColumn("new", F.lit(False)), allowMissingColumns=True)
        copies = Window.partitionBy("frame_id", "text").orderBy("received_at", "new")
        gap = F.unix_micros("received_at") - F.unix_micros(F.lag("received_at").over(copies))
        kept = both.withColumn("gap", gap).where(F.col("new") & (F.col("gap").isNull() | (F.col("gap") > window_us)))
        out = kept.select(*FRAME.fieldNames()).unionByName(frames.where("frame_id is null"))
        out.write.mode("overwrite").parquet(f"{output}/batch={batch_id}")
        # The watermark bounds what later batches compare with: landings of the last window.
        newest = both.agg(F.max(F.unix_micros("received_at")).alias("newest"))
        recent = both.join(F.broadcast(newest), how="inner", on=F.unix_micros("received_at") >= F.col("newest") - window_us)
        recent.select("frame_id", "text", "received_at").distinct().write.mode("overwrite").parquet(f"{landed}/batch={batch_id}")

    return write


def run_dedup(
    frame_stream: DataFrame, output: str, landed: str, checkpoint: str, window_ms: int = 600_000, trigger: dict | None = None
) -> StreamingQuery:
    """Start a stream that drops repeated frames and writes the others to ``output``.

    A frame is dropped when the same (frame_id, text) landed at most ``window_ms``
    before it.  Frames without an id pass untouched, and so do new frames however late
    they land.  Each batch compares its frames with each other and with the landings of
    the last ``window_ms``, which it hands on in the folder ``landed``; a copy that lands
    out of order by more than that may pass.  A replayed batch replaces what it wrote.
    """
    writer = frame_stream.writeStream.foreachBatch(_dedup_batch(output, landed, window_ms))
    return writer.option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start()


# ---------------------------------------------------------------- ingest


def _next_offsets(spark: SparkSession, log_path: str, batch_id: int) -> DataFrame | None:
    """Next free offset of every partition after the batch before ``batch_id``, so a replay gives the same numbers."""
    if not batch_id:
        return None
    return spark.read.schema("partition int, next_offset long").parquet(f"{log_path}-offsets/batch={batch_id - 1}")


def _write_batch(placed: DataFrame, before: DataFrame | None, log_path: str, batch_id: int) -> None:
    """Write a batch's numbered messages, then the next free offset of every partition."""
    path = f"{log_path}/batch={batch_id}"
    placed.withColumn("timestamp", F.current_timestamp()).write.mode("overwrite").parquet(path)
    # Taken from what was written, so that the messages are worked out once.
    written = placed.sparkSession.read.schema("partition int, offset long").parquet(path)
    ends = written.select("partition", (F.col("offset") + 1).alias("next_offset"))
    # A partition without new messages keeps its place.
    ends = (ends if before is None else ends.unionByName(before)).groupBy("partition").agg(F.max("next_offset").alias("next_offset"))
    ends.coalesce(1).write.mode("overwrite").parquet(f"{log_path}-offsets/batch={batch_id}")


def append_batch(messages: DataFrame, log_path: str, batch_id: int, partitions: int, partition_col: str | None = None) -> None:
    """Append a batch's messages (key, value, topic) to the log table at ``log_path``; a replayed batch replaces its own."""
    before = _next_offsets(messages.sparkSession, log_path, batch_id)
    _write_batch(log_ops.assign_offsets(messages, before, partitions, partition_col), before, log_path, batch_id)


def append_keyed_batch(messages: DataFrame, log_path: str, batch_id: int, partitions: int, order: list[str]) -> None:
    """Append a batch's messages like ``append_batch``, each key in one partition and there in the given order.

    One task sorts and numbers what a batch adds to a log partition, so this is for batches
    with few messages for each key; ``append_batch`` spreads large ones.
    """
    before = _next_offsets(messages.sparkSession, log_path, batch_id)
    keyed = messages.withColumn("partition", log_ops.key_partition(F.col("key"), partitions))
    number = F.row_number().over(Window.partitionBy("partition").orderBy(*order)).cast("long") - 1
    placed = keyed.withColumn("offset", number)
    if before is not None:
        free = F.coalesce("next_offset", F.lit(0))
        placed = placed.join(F.broadcast(before), "partition", "left").withColumn("offset", F.col("offset") + free).drop("next_offset")
    _write_batch(placed, before, log_path, batch_id)


def _ingest_batch(log_path: str, quarantine_path: str, topic: str, partitions: int):
    def write(frames: DataFrame, batch_id: int) -> None:
        judged = feed.enforce_schema(frames).persist()
        try:
            feed.rejected_trades(judged).write.mode("overwrite").parquet(f"{quarantine_path}/batch={batch_id}")
            accepted = avro.with_encoded(feed.accepted_trades(judged).select(*TRADE_FIELDS.fieldNames()), keep=[])
            messages = accepted.select(F.lit(None).cast("binary").alias("key"), "value", F.lit(topic).alias("topic"))
            append_batch(messages, log_path, batch_id, partitions)
        finally:
            judged.unpersist()

    return write


def run_ingest(
    spark: SparkSession,
    frame_stream: DataFrame,
    log_path: str,
    quarantine_path: str,
    checkpoint: str,
    topic: str = "trades",
    partitions: int = 8,
) -> None:
    """Drain the frame stream onto the log table at ``log_path``, one idempotent append per batch."""
    query = (
        frame_stream.writeStream.foreachBatch(_ingest_batch(log_path, quarantine_path, topic, partitions))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    finish(query)


def read_ingested(spark: SparkSession, log_path: str) -> DataFrame:
    """Messages written by the streaming ingest, with the log's message columns."""
    stored = spark.read.option("basePath", log_path).parquet(log_path)
    return stored.select("key", "value", "topic", "partition", "offset")
