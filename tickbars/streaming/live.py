"""The live candle stream: trade log -> stored trades -> watermarked candles.

Two chained streams do the work.  The first decodes each payload once and stores its
trades and, apart from them, the messages it sets aside.  The second reads the stored
trades and keeps the candles: Spark's windowed aggregation with
``withWatermark("event_time", "1 minute")`` in update mode.  Spark's file sink lists the
files of committed batches, and its file source reads only those, so either stream can
stop or fail and start again without losing or repeating a trade.

Each micro-batch's updated candles go to the update log (see ``update_log``).  Offsets,
open candles and the watermark live in each query's checkpoint folder.

Spark drops a row as late when its window closed before the batch started:
the late-row cut of batch n is the watermark in force in batch n-1, that is
the newest valid trade time of batches 0..n-2 minus the delay.  State of a
window is evicted once the batch's own watermark passes its end.

Set aside are payloads that do not decode and, on request, trades stamped well after
their message was appended: one clock that runs ahead would otherwise move the watermark
and close every symbol's candles early.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass, field
from threading import Event

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery, StreamingQueryListener

from tickbars.functions.time import MINUTE_MS, event_time, interval_string
from tickbars.operators import candles, wire
from tickbars.schemas import CANDLE_COLUMNS
from tickbars.streaming import update_log

DELAY_MS = MINUTE_MS
#: State partitions of a candle stream.  Each task hands on one partial candle per symbol and
#: minute, however many trades it read, so a few partitions hold them.
CANDLE_PARTITIONS = 4


UNDECODABLE = "undecodable"
STAMPED_AHEAD = "stamped ahead"
PLACE = ["topic", "partition", "offset"]
#: What the decoding stream stores, in the folders ``aside=false`` and ``aside=true``.
JUDGED = (
    "topic string, partition int, offset long, value binary, reason string, trade_conditions array<string>, "
    "symbol string, price double, volume double, timestamp long, aside boolean"
)


def judged_messages(log_stream: DataFrame, topic: str = "trades", max_ahead_ms: int | None = None) -> DataFrame:
    """Every non-null message of ``topic``, decoded: its trade, or ``aside`` with the payload and the reason.

    With ``max_ahead_ms``, trades stamped more than that after their append time are set aside too.
    """
    # The append time in ms; decoding would hide it behind the trade's own.
    rows = log_stream.where(F.col("topic") == F.lit(topic)).select(*PLACE, "value", F.unix_millis("timestamp").alias("appended_ms"))
    decoded, trade = wire.with_decoded(rows), F.col(wire.DECODED)
    reason = F.when(trade["error"].isNotNull(), F.lit(UNDECODABLE))
    if max_ahead_ms is not None:
        reason = reason.when(trade["timestamp"] - F.col("appended_ms") > F.lit(max_ahead_ms), F.lit(STAMPED_AHEAD))
    return decoded.withColumn("reason", reason).select(
        *PLACE,
        F.when(F.col("reason").isNotNull(), F.col("value")).alias("value"),
        "reason",
        *[trade[c].alias(c) for c in wire.TRADE_COLUMNS],
        F.col("reason").isNotNull().alias("aside"),
    )


def decoded_trades(log_stream: DataFrame, topic: str = "trades", max_ahead_ms: int | None = None) -> DataFrame:
    """The trades of ``judged_messages`` with their log position."""
    return judged_messages(log_stream, topic, max_ahead_ms).where("not aside").select(*PLACE, *wire.TRADE_COLUMNS)


def timed_trades(log_stream: DataFrame, topic: str = "trades") -> DataFrame:
    """Decoded trades with their place in the log and ``log_us``, the append time in microseconds."""
    # The append time is taken first; decoding would hide it behind the trade's own.
    rows = log_stream.where(F.col("topic") == F.lit(topic)).select(*PLACE, "value", F.unix_micros("timestamp").alias("log_us"))
    return wire.decode_log(rows, wire.PERMISSIVE, [*PLACE, "log_us"])


def watermarked_valid(trades: DataFrame, delay_ms: int = DELAY_MS) -> DataFrame:
    """Valid trades with ``event_time`` and a watermark of ``delay_ms`` on it.

    The filter comes first, so invalid trades never move the watermark.
    """
    valid = candles.valid_trades(trades).withColumn("event_time", event_time("timestamp"))
    return valid.withWatermark("event_time", interval_string(delay_ms))


def candle_updates(trades: DataFrame, delay_ms: int = DELAY_MS) -> DataFrame:
    """One-minute candles of a trade stream, opened and closed by ties on (partition, offset)."""
    return candles.ohlcv(watermarked_valid(trades, delay_ms), MINUTE_MS, candles.log_order())


@dataclass
class StreamRun:
    """What a finished run of a stream leaves behind: its folders and per-batch progress."""

    output: str
    checkpoint: str
    progress: list[dict] = field(default_factory=list)


class no_data_batches:
    """Context in which queries started run (or skip) Spark's no-data micro-batches.

    A no-data batch only advances the watermark; with them off, every batch
    is one step of the source, so batch ids follow the source's files.
    """

    KEY = "spark.sql.streaming.noDataMicroBatches.enabled"

    def __init__(self, spark: SparkSession, enabled: bool):
        self.spark, self.enabled = spark, enabled

    def __enter__(self):
        self.before = self.spark.conf.get(self.KEY, "true")
        self.spark.conf.set(self.KEY, "true" if self.enabled else "false")
        return self

    def __exit__(self, *exc):
        self.spark.conf.set(self.KEY, self.before)
        return False


class BatchLog(StreamingQueryListener):
    """Keeps the progress of every micro-batch of the queries that run while it listens.

    A query itself remembers its last hundred updates only.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.rows: dict[str, dict[int, dict]] = defaultdict(dict)
        self.ended: dict[str, Event] = defaultdict(Event)

    def __enter__(self) -> BatchLog:
        self.spark.streams.addListener(self)
        return self

    def __exit__(self, *exc) -> bool:
        self.spark.streams.removeListener(self)
        return False

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        p = event.progress
        times = p.eventTime or {}
        before = self.rows[str(p.runId)].get(int(p.batchId))
        if before is None or p.numInputRows:
            self.rows[str(p.runId)][int(p.batchId)] = {
                "batch_id": int(p.batchId),
                "input_rows": int(p.numInputRows),
                "watermark": times.get("watermark"),
                "max_event_time": times.get("max"),
                "held": sum(o.numRowsTotal for o in p.stateOperators),
                "freed": sum(o.numRowsRemoved for o in p.stateOperators),
                "dropped": sum(o.numRowsDroppedByWatermark for o in p.stateOperators),
            }

    def onQueryTerminated(self, event) -> None:
        self.ended[str(event.runId)].set()

    def finish(self, query: StreamingQuery) -> list[dict]:
        """Wait for the query to end and return its batches in order."""
        finish(query)
        # Updates are delivered in order, the end of the query last.
        if not self.ended[str(query.runId)].wait(timeout=120):
            raise TimeoutError("the stream ended, but its last updates did not arrive")
        rows = self.rows[str(query.runId)]
        return [rows[batch] for batch in sorted(rows)]


def finish(query: StreamingQuery) -> None:
    """Wait until the query stops; raise the error that stopped it, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def start_stateful(
    spark: SparkSession, writer: DataStreamWriter, trigger: dict | None = None, partitions: int | None = None
) -> StreamingQuery:
    """Start a query that keeps state, with no more state partitions than the cluster has cores, or than ``partitions``.

    Every batch loads and saves each state partition and may write a file for it, however
    few rows it holds, so a partition count made for large batch jobs would take most of a
    small batch's time.  The count is kept in the checkpoint and stays when the query starts
    again.  ``spark.default.parallelism`` sets it for a cluster that will grow.
    """
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    cores = spark.sparkContext.defaultParallelism
    spark.conf.set(key, str(min(int(before), cores, partitions or cores)))
    try:
        return (writer.trigger(**trigger) if trigger else writer).start()
    finally:
        spark.conf.set(key, before)


def start_update_log(
    trades: DataFrame,
    output: str,
    checkpoint: str,
    delay_ms: int = DELAY_MS,
    trigger: dict | None = None,
    write: Callable[[DataFrame, int], None] | None = None,
) -> StreamingQuery:
    """Start the candle stream over ``trades`` and return the running query; it goes on until ``stop()`` is called.

    Updated candles of each batch go to the update log at ``output``, or to ``write``.
    ``trigger`` takes the options of Spark's ``trigger``, such as
    ``{"processingTime": "10 seconds"}``; without it a batch starts as soon as the last
    one ends.  How much a batch reads is an option of the source.
    """
    writer = candle_updates(trades, delay_ms).writeStream.outputMode("update")
    writer = writer.foreachBatch(write or update_log.writer(output)).option("checkpointLocation", checkpoint)
    return start_stateful(trades.sparkSession, writer, trigger, CANDLE_PARTITIONS)


def run_update_log(
    spark: SparkSession,
    trades: DataFrame,
    output: str,
    checkpoint: str,
    delay_ms: int = DELAY_MS,
    write: Callable[[DataFrame, int], None] | None = None,
) -> StreamRun:
    """Run the candle stream over everything available now; write the update log to ``output``.

    The query drains the backlog in as many batches as the source's rate limit
    gives, then stops; started again on the same checkpoint it resumes where it left off.
    """
    with BatchLog(spark) as batches:
        query = start_update_log(trades, output, checkpoint, delay_ms, {"availableNow": True}, write)
        return StreamRun(output, checkpoint, batches.finish(query))


def start_trade_tap(log_stream: DataFrame, output: str, checkpoint: str, topic: str = "trades") -> StreamingQuery:
    """Start recording, per micro-batch, every decoded trade with its batch id and validity.

    Run over the same backlog with the same rate limit as the candle stream,
    it sees the same batches, so late drops and per-batch counts can be
    reported next to the update log.
    """
    trades = decoded_trades(log_stream, topic).withColumn("valid", candles.is_valid_trade())

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.select("topic", "partition", "offset", "symbol", "price", "volume", "timestamp", "valid").write.mode(
            "overwrite"
        ).parquet(f"{output}/batch_id={batch_id}")

    return trades.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def run_final_candles(
    spark: SparkSession,
    log_stream: DataFrame,
    output: str,
    checkpoint: str,
    topic: str = "trades",
    delay_ms: int = DELAY_MS,
) -> StreamRun:
    """Append-mode candle stream: each candle is written once, when the watermark closes it.

    The Parquet file sink records committed batches in its own log, so a
    restarted query never writes a candle twice.
    """
    updates = candle_updates(decoded_trades(log_stream, topic), delay_ms)
    writer = updates.writeStream.outputMode("append").format("parquet").option("path", output)
    finish(start_stateful(spark, writer.option("checkpointLocation", checkpoint), {"availableNow": True}, CANDLE_PARTITIONS))
    return StreamRun(output, checkpoint)


def start_decoder(
    log_stream: DataFrame,
    output: str,
    checkpoint: str,
    topic: str = "trades",
    trigger: dict | None = None,
    max_ahead_ms: int | None = None,
) -> StreamingQuery:
    """Start storing the log's trades, and apart from them the messages set aside, at ``output``."""
    writer = (
        judged_messages(log_stream, topic, max_ahead_ms)
        .writeStream.outputMode("append")
        .format("parquet")
        .partitionBy("aside")
        .option("path", output)
        .option("checkpointLocation", checkpoint)
    )
    return (writer.trigger(**trigger) if trigger else writer).start()


def run_decoder(
    log_stream: DataFrame, output: str, checkpoint: str, topic: str = "trades", max_ahead_ms: int | None = None
) -> None:
    """Store what is there now, then stop."""
    finish(start_decoder(log_stream, output, checkpoint, topic, {"availableNow": True}, max_ahead_ms))


def stored_trades(spark: SparkSession, output: str, stream: bool = True) -> DataFrame:
    """The trades stored by the decoding stream, with their log position, as a stream or a batch."""
    if stream:
        # A stream can start before the first trade is stored, but not before the folder is there.
        spark.createDataFrame([], JUDGED).write.mode("ignore").partitionBy("aside").parquet(output)
    reader = spark.readStream if stream else spark.read
    return reader.schema(JUDGED).parquet(output).where("not aside").select(*PLACE, *wire.TRADE_COLUMNS)


@dataclass
class CandleService:
    """A running candle stream and the stream that decodes its trades, until ``stop``."""

    output: str
    decoded: str
    decoder: StreamingQuery
    candles: StreamingQuery

    def settle(self) -> None:
        """Wait until the candles of everything that has arrived are written; raise if a stream failed."""
        self.decoder.processAllAvailable()
        self.candles.processAllAvailable()

    def stop(self) -> None:
        """Finish what has arrived, then stop both streams.

        Started again on the same folder, the service goes on where it stopped.
        """
        try:
            self.settle()
        finally:
            self.decoder.stop()
            self.candles.stop()


def start_service(
    log_stream: DataFrame,
    folder: str,
    topic: str = "trades",
    delay_ms: int = DELAY_MS,
    trigger: dict | None = None,
    max_ahead_ms: int | None = None,
) -> CandleService:
    """Start the decoding and the candle stream; output and checkpoints lie in ``folder``."""
    output, decoded = f"{folder}/updates", f"{folder}/decoded"
    trades = stored_trades(log_stream.sparkSession, decoded)
    decoder = start_decoder(log_stream, decoded, f"{folder}/decoded-checkpoint", topic, trigger, max_ahead_ms)
    try:
        candle_query = start_update_log(trades, output, f"{folder}/checkpoint", delay_ms, trigger)
    except Exception:
        decoder.stop()
        raise
    return CandleService(output, decoded, decoder, candle_query)


# ---------------------------------------------------------------- reading what a run left


def read_quarantine(spark: SparkSession, decoded: str) -> DataFrame:
    """The messages that the decoding stream set aside, with the reason."""
    return spark.read.schema(JUDGED).parquet(decoded).where("aside").select(*PLACE, "value", "reason")


def saved_candles(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The open candles as the stopped stream's saved state holds them.

    Reads the aggregate's buffers in the checkpoint through Spark's state reader,
    one task per state partition, and changes nothing there: the stream can start
    again from it.  The buffers follow the order of the measures in
    ``operators.candles``; open and close carry the order key they were picked by.
    """
    buffers = (
        "struct<open:double,open_key:decimal(38,0),high:double,low:double,"
        "close:double,close_key:decimal(38,0),volume:double>"
    )
    state = spark.read.format("statestore").load(checkpoint)
    return state.select("key.symbol", "key.window", F.col("value").cast(buffers).alias("c")).select(
        "symbol",
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        *[F.col(f"c.{name}").alias(name) for name in CANDLE_COLUMNS[3:]],
    )
