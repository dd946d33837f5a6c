"""Finished candles of the live stream, published once each to a log topic keyed by symbol.

A message's value is a bare Avro datum of::

    record Candle {
      string symbol; long window_start; long window_end;
      double open; double high; double low; double close; double volume;
    }

with times in epoch milliseconds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickbars.functions import avro
from tickbars.schemas import CANDLE_COLUMNS
from tickbars.streaming import frames, live


def candle_datum() -> Column:
    """The Avro datum of a candle row."""
    times = [avro.varint_hex(F.unix_millis(c)) for c in CANDLE_COLUMNS[1:3]]
    return F.unhex(F.concat(avro.string_hex("symbol"), *times, *[avro.double_hex(c) for c in CANDLE_COLUMNS[3:]]))


def start_candles(
    trades: DataFrame,
    log_path: str,
    checkpoint: str,
    topic: str = "candles",
    partitions: int = 8,
    delay_ms: int = live.DELAY_MS,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start publishing each candle of the ``trades`` stream to the log at ``log_path`` when the watermark closes it.

    A batch that is replayed after a failure replaces its own messages, with the same offsets.
    """

    # Part of the stream's own plan, which is analysed once; made for each batch, the datum's many expressions took most of its time.
    key = F.encode("symbol", "UTF-8").alias("key")
    messages = live.candle_updates(trades, delay_ms).select(key, candle_datum().alias("value"), F.lit(topic).alias("topic"), *CANDLE_COLUMNS)

    def write(batch: DataFrame, batch_id: int) -> None:
        # A symbol has one candle a minute, so no partition's share of a batch is large.
        frames.append_keyed_batch(batch, log_path, batch_id, partitions, ["window_start", "symbol"])

    writer = messages.writeStream.outputMode("append").foreachBatch(write)
    writer = writer.option("checkpointLocation", checkpoint)
    return live.start_stateful(trades.sparkSession, writer, trigger, live.CANDLE_PARTITIONS)


def read_candles(spark: SparkSession, log_path: str) -> DataFrame:
    """The published messages, with what their values hold."""
    stored = spark.read.option("basePath", log_path).parquet(log_path)
    return stored.select("key", "value", "topic", "partition", "offset", *CANDLE_COLUMNS)
