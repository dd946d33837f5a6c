"""Trade activity reports: duplicates, condition codes, per-symbol and per-hour summaries.

All of these are one ``groupBy`` with mergeable aggregates, so Spark
pre-aggregates inside every input partition before the shuffle; a hot symbol
sends one partial row per partition, not its trades.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickbars.functions.time import MINUTE_MS, utc_day, utc_hour_of_day, window_start_ms
from tickbars.operators.candles import is_valid_trade

TRADE_VALUES = ["trade_conditions", "symbol", "price", "volume", "timestamp"]


def duplicate_trades(trades: DataFrame) -> DataFrame:
    """Groups of trades equal in every field but ``seq``, seen two or more times.

    Grouping keys compare NaN equal to NaN, and a null list only to null.
    """
    return (
        trades.groupBy(*TRADE_VALUES)
        .agg(F.min("seq").alias("first_seq"), F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
        .select("first_seq", "copies", "symbol", "timestamp")
    )


def duplicate_frames(frames: DataFrame) -> DataFrame:
    """Frames with an id landed more than once with the same text."""
    return (
        frames.where(F.col("frame_id").isNotNull())
        .groupBy("frame_id", "value")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
        )
        .where(F.col("copies") >= 2)
        .select("frame_id", "copies", "first_received", "last_received")
    )


def condition_code_counts(trades: DataFrame) -> DataFrame:
    """Per condition code: list elements equal to it, and trades listing it at least once.

    Each trade's list is first folded to (code, times listed) pairs inside the
    row, so a trade adds one row per distinct code and the aggregate counts
    trades and occurrences in one pass.
    """
    codes = F.col("trade_conditions")
    pairs = F.transform(
        F.array_distinct(F.filter(codes, lambda c: c.isNotNull())),
        lambda c: F.struct(c.alias("code"), F.size(F.filter(codes, lambda x: x == c)).alias("n")),
    )
    listed = trades.select(F.explode(pairs).alias("p")).select("p.code", "p.n")
    return listed.groupBy("code").agg(F.sum("n").cast("bigint").alias("occurrences"), F.count(F.lit(1)).alias("trades"))


def symbol_activity(trades: DataFrame) -> DataFrame:
    """Per symbol: trades, valid trades, valid volume, minutes with a valid trade, first and last time.

    Minutes are counted as the distinct minute starts of valid trades, which
    Spark plans as a two-level aggregate (per symbol and minute, then per
    symbol), still keyed so a hot symbol's minutes spread over many tasks.
    """
    valid = is_valid_trade()
    minute = F.when(valid, window_start_ms("timestamp", MINUTE_MS))
    per_minute = trades.groupBy("symbol", minute.alias("_minute")).agg(
        F.count(F.lit(1)).alias("_trades"),
        F.count(F.when(valid, F.lit(1))).alias("_valid"),
        F.sum(F.when(valid, F.col("volume"))).alias("_volume"),
        F.min("timestamp").alias("_first"),
        F.max("timestamp").alias("_last"),
    )
    return per_minute.groupBy("symbol").agg(
        F.sum("_trades").cast("bigint").alias("trades"),
        F.sum("_valid").cast("bigint").alias("valid_trades"),
        F.coalesce(F.sum("_volume"), F.lit(0.0)).alias("volume"),
        F.count("_minute").alias("candles"),
        F.min("_first").alias("first_ts"),
        F.max("_last").alias("last_ts"),
    )


def top_symbols_by_volume(trades: DataFrame, k: int = 5) -> DataFrame:
    """Per UTC day, the ``k`` symbols with the largest valid volume (ties by symbol text).

    The ranking window runs over the per-(day, symbol) totals, one row per
    symbol and day, never over trades.
    """
    totals = (
        trades.where(is_valid_trade())
        .groupBy(utc_day("timestamp").alias("day"), "symbol")
        .agg(F.sum("volume").alias("volume"))
    )
    # Spark orders strings by their UTF-8 bytes, which is code-point order.
    rank = F.row_number().over(Window.partitionBy("day").orderBy(F.col("volume").desc(), F.col("symbol").asc()))
    return totals.withColumn("rank", rank.cast("int")).where(F.col("rank") <= k).select(
        "day", "rank", "symbol", "volume"
    )


def trade_time_histogram(trades: DataFrame) -> DataFrame:
    """Valid trades and volume per symbol and UTC hour of day, with the number of days seen."""
    valid = trades.where(is_valid_trade())
    per_day = valid.groupBy(
        "symbol", utc_hour_of_day("timestamp").alias("hour"), utc_day("timestamp").alias("_day")
    ).agg(F.count(F.lit(1)).alias("_trades"), F.sum("volume").alias("_volume"))
    return per_day.groupBy("symbol", "hour").agg(
        F.sum("_trades").cast("bigint").alias("trades"),
        F.sum("_volume").alias("volume"),
        F.count(F.lit(1)).alias("days"),
    )
