"""Streaming jobs over the stored tables, each read as an unbounded stream of its files.

Each function takes ``(spark, tables_dir)``, drains the stream and returns what it
wrote, read back as a DataFrame.  To keep a stream running, use
``streaming.live.start_update_log``.
Output and checkpoint folders are fresh folders under the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickbars.schemas import FRAME, LOG_RECORD
from tickbars.sources.frames import stream_frames, stream_table
from tickbars.sources.tables import new_output_dir
from tickbars.streaming import frames as frame_streams
from tickbars.streaming import live, update_log


def _decoded(spark: SparkSession, tables_dir: str, folder: str, topic: str) -> str:
    """Drain the log into stored trades and messages set aside; returns where they lie."""
    log = stream_table(spark, tables_dir, "trade_log", LOG_RECORD)
    live.run_decoder(log, f"{folder}/decoded", f"{folder}/decoded-checkpoint", topic)
    return f"{folder}/decoded"


def live_candles(spark: SparkSession, tables_dir: str, topic: str = "trades") -> DataFrame:
    """The live candle stream over the log; the latest emitted row of every candle.

    One stream decodes the log and sets undecodable payloads aside, the other keeps the
    candles of the trades it stored.
    """
    folder = new_output_dir(spark, "live-candles")
    trades = live.stored_trades(spark, _decoded(spark, tables_dir, folder, topic))
    run = live.run_update_log(spark, trades, f"{folder}/updates", f"{folder}/checkpoint")
    return update_log.latest(update_log.read(spark, run.output))


def stream_decode_quarantine(spark: SparkSession, tables_dir: str, topic: str = "trades") -> DataFrame:
    """Payloads of the streamed log that do not decode, diverted to a quarantine table."""
    decoded = _decoded(spark, tables_dir, new_output_dir(spark, "stream-quarantine"), topic)
    return live.read_quarantine(spark, decoded).drop("reason")


def frame_ingest_stream(spark: SparkSession, tables_dir: str, topic: str = "trades") -> DataFrame:
    """Landed frames streamed onto the trade log, one idempotent append per micro-batch."""
    folder = new_output_dir(spark, "ingest-stream")
    frame_streams.run_ingest(
        spark, stream_frames(spark, tables_dir), f"{folder}/log", f"{folder}/quarantine", f"{folder}/checkpoint", topic
    )
    return frame_streams.read_ingested(spark, f"{folder}/log")


def stream_frame_dedup(spark: SparkSession, tables_dir: str, window_ms: int = 600_000) -> DataFrame:
    """Landed frames streamed through the watermark-bounded de-duplication."""
    folder = new_output_dir(spark, "frame-dedup")
    query = frame_streams.run_dedup(
        stream_frames(spark, tables_dir), f"{folder}/frames", f"{folder}/landed", f"{folder}/checkpoint", window_ms
    )
    live.finish(query)
    # Without the batch, which Spark takes from the folders' names.
    return spark.read.schema(FRAME).parquet(f"{folder}/frames").select(*FRAME.fieldNames())


def candle_sink(spark: SparkSession, tables_dir: str, topic: str = "trades", rows: int = 20) -> DataFrame:
    """Print ``rows`` of every micro-batch's updated candles, untruncated, and keep all of them as the update log."""
    folder = new_output_dir(spark, "candle-sink")
    output = f"{folder}/updates"
    trades = live.decoded_trades(stream_table(spark, tables_dir, "trade_log", LOG_RECORD), topic)
    live.run_update_log(spark, trades, output, f"{folder}/checkpoint", write=update_log.writer(output, console=rows))
    return update_log.read(spark, output)
