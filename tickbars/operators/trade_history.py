"""Decoded trades of message logs, stored by the UTC day of the trade.

Payloads are decoded once, when they are loaded.  Each load has a name and writes its own
folder below every day it has trades for, so repeating a load replaces exactly what it
wrote before, days without new trades stay untouched, and later jobs read only the days
they need.  Payloads that do not decode are kept aside with the reason.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbars.functions.time import utc_day, utc_day_of
from tickbars.operators import wire

PLACE = ["source", "topic", "partition", "offset"]
TABLE = (
    "source string, topic string, partition int, offset long, value binary, error string, trade_conditions array<string>, "
    "symbol string, price double, volume double, timestamp long, aside boolean, day date, load string"
)


def load(log: DataFrame, path: str, name: str) -> None:
    """Add the trades of ``log`` to the history at ``path`` as load ``name``.

    ``log`` has a log's columns, and ``source`` if the history holds several logs.  Rows
    without a payload are passed over.  A repeated load must hold the same rows or more.
    """
    if "source" not in log.columns:
        log = log.withColumn("source", F.lit(None).cast("string"))
    # The append day is taken first; decoding would hide it behind the trade's own time.
    rows = log.select(*PLACE, "value", utc_day_of("timestamp").alias("appended"))
    trade = F.col(wire.DECODED)
    judged = wire.with_decoded(rows).select(
        *PLACE,
        F.when(trade["error"].isNotNull(), F.col("value")).alias("value"),
        trade["error"].alias("error"),
        *[trade[c].alias(c) for c in wire.TRADE_COLUMNS],
        trade["error"].isNotNull().alias("aside"),
        F.coalesce(utc_day(trade["timestamp"]), "appended").alias("day"),
        F.lit(name).alias("load"),
    )
    writer = judged.hint("rebalance", "aside", "day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("aside", "day", "load").parquet(path)


def _stored(spark: SparkSession, path: str, aside: bool) -> DataFrame:
    return spark.read.schema(TABLE).parquet(path).where(F.col("aside") == F.lit(aside))


def trades(spark: SparkSession, path: str, days: Sequence | None = None, name: str | None = None) -> DataFrame:
    """The stored trades with their place in the log and their ``day``; only those of ``days`` or of load ``name`` if given."""
    found = _stored(spark, path, False)
    if days is not None:
        found = found.where(F.col("day").isin(list(days)))
    if name is not None:
        found = found.where(F.col("load") == F.lit(name))
    return found.select(*PLACE, "day", *wire.TRADE_COLUMNS)


def set_aside(spark: SparkSession, path: str) -> DataFrame:
    """Payloads that do not decode, with the reason."""
    return _stored(spark, path, True).select(*PLACE, "value", "error")
