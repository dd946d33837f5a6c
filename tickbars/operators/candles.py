"""OHLCV candles: open, high, low, close and volume per symbol and time window.

The candle is one ``groupBy(symbol, window)`` with five mergeable aggregates, so
Spark plans it as a partial ``HashAggregate`` on each input partition, one
shuffle of (at most) one row per candle per partition, and a final
``HashAggregate``.  Open and close need a total order of the trades inside a
window; that order is a packed decimal key (see ``functions.ordering``), which
keeps the aggregate on the hash path instead of a sort.

A hot symbol is not a skew problem here: the shuffle key is (symbol, window), so
a symbol's trades spread over as many reducers as it has windows, and the map
side has already collapsed each partition's rows to one per candle.

Every function accepts a batch or a streaming DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickbars.functions import ordering
from tickbars.functions.time import (
    MINUTE_MS,
    event_time,
    interval_string,
    window_offset_ms,
    window_start_ms,
)
from tickbars.schemas import CANDLE_COLUMNS

ORDER_KEY = "_trade_order"

LAWS = (
    "low_above_open",
    "low_above_close",
    "open_above_high",
    "close_above_high",
    "volume_not_positive",
    "window_not_one_minute",
    "duplicate_key",
)


def is_valid_trade(price: str = "price", volume: str = "volume") -> Column:
    """Strictly positive price and volume.  NaN and +infinity pass, null fails."""
    return (F.col(price) > F.lit(0.0)) & (F.col(volume) > F.lit(0.0))


def valid_trades(trades: DataFrame) -> DataFrame:
    """Keep trades with strictly positive price and volume, all columns unchanged."""
    return trades.where(is_valid_trade())


def with_event_time(trades: DataFrame, millis: str = "timestamp", name: str = "event_time") -> DataFrame:
    """Add the exact event timestamp of each trade's epoch-millisecond time."""
    return trades.withColumn(name, event_time(millis))


def assign_window(trades: DataFrame, width_ms: int = MINUTE_MS, millis: str = "timestamp") -> DataFrame:
    """Add ``window_start`` and ``window_end`` of the epoch-aligned window of each trade."""
    start = window_start_ms(millis, width_ms)
    return trades.withColumn("window_start", event_time(start)).withColumn(
        "window_end", event_time(start + F.lit(width_ms))
    )


def seq_order(seq: str = "seq") -> list[ordering.OrderPart]:
    """Break timestamp ties by arrival sequence number."""
    return [ordering.seq_part(seq)]


def log_order() -> list[ordering.OrderPart]:
    """Break timestamp ties by log position: partition, then offset."""
    return [
        ordering.OrderPart(F.col("partition"), ordering.INT_BOUND, "partition"),
        ordering.OrderPart(F.col("offset"), ordering.LONG_BOUND, "offset"),
    ]


def price_order() -> list[ordering.OrderPart]:
    """Break timestamp ties by price: the open is the lowest, the close the highest."""
    return [ordering.price_part("price")]


def _measures(key: Column) -> list[Column]:
    return [
        F.min_by("price", key).alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", key).alias("close"),
        F.sum("volume").alias("volume"),
    ]


def ohlcv(
    trades: DataFrame,
    width_ms: int = MINUTE_MS,
    tiebreak: list[ordering.OrderPart] | None = None,
    millis: str = "timestamp",
    order_columns: list[Column] | None = None,
) -> DataFrame:
    """Candles of ``width_ms`` per symbol over ``trades`` (already filtered to valid ones).

    ``tiebreak`` orders trades that share a millisecond; the default is ``seq``.
    On a stream the input must carry a watermark on ``event_time`` (see
    ``streaming.live``); the window is then Spark's ``window`` on that column so
    state is evicted and late rows are dropped by the watermark.
    """
    parts = seq_order() if tiebreak is None else tiebreak
    # The key is computed in a projection below the aggregate: a price tie
    # breaker reads the double's bits by reflection, which Spark treats as
    # non-deterministic and refuses inside an aggregate's arguments.
    if order_columns is None:
        key_col = ordering.trade_order_key(width_ms, parts, millis)
    else:
        # A tie breaker too wide to pack into one decimal: compare a struct,
        # which Spark aggregates with a sort instead of a hash.
        key_col = F.struct(window_offset_ms(millis, width_ms).alias("t"), *order_columns)
    trades = trades.withColumn(ORDER_KEY, key_col)
    key = F.col(ORDER_KEY)
    if trades.isStreaming:
        grouped = trades.groupBy(F.window("event_time", interval_string(width_ms)).alias("window"), F.col("symbol"))
        return grouped.agg(*_measures(key)).select(
            "symbol",
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "open",
            "high",
            "low",
            "close",
            "volume",
        )
    start = window_start_ms(millis, width_ms).alias("window_start_ms")
    grouped = trades.groupBy(F.col("symbol"), start)
    return grouped.agg(*_measures(key)).select(
        "symbol",
        event_time("window_start_ms").alias("window_start"),
        event_time(F.col("window_start_ms") + F.lit(width_ms)).alias("window_end"),
        "open",
        "high",
        "low",
        "close",
        "volume",
    )


def rollup(candles: DataFrame, width_ms: int) -> DataFrame:
    """Combine stored candles into wider epoch-aligned candles without rereading trades.

    ``width_ms`` must be a multiple of the input width.  Open comes from the
    earliest input candle, close from the latest; each input candle has a
    distinct start per symbol, so there are no ties.
    """
    start_ms = F.unix_millis("window_start")
    wide = window_start_ms(start_ms, width_ms).alias("wide_start_ms")
    grouped = candles.groupBy(F.col("symbol"), wide)
    return grouped.agg(
        F.min_by("open", "window_start").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", "window_start").alias("close"),
        F.sum("volume").alias("volume"),
    ).select(
        "symbol",
        event_time("wide_start_ms").alias("window_start"),
        event_time(F.col("wide_start_ms") + F.lit(width_ms)).alias("window_end"),
        "open",
        "high",
        "low",
        "close",
        "volume",
    )


def broken_laws(candles: DataFrame, width_ms: int = MINUTE_MS) -> DataFrame:
    """One row per (candle, law) that a candle table breaks.

    Laws: low <= open, low <= close, open <= high, close <= high, volume > 0,
    window width as stated, and one row per (symbol, window_start).  Spark's
    double ordering already treats NaN as the largest value and equal to itself.
    """
    width_us = F.lit(width_ms * 1000)
    checks = [
        ("low_above_open", F.col("low") > F.col("open")),
        ("low_above_close", F.col("low") > F.col("close")),
        ("open_above_high", F.col("open") > F.col("high")),
        ("close_above_high", F.col("close") > F.col("high")),
        ("volume_not_positive", ~F.coalesce(F.col("volume") > F.lit(0.0), F.lit(False))),
        (
            "window_not_one_minute" if width_ms == MINUTE_MS else "window_width",
            F.coalesce(F.unix_micros("window_end") - F.unix_micros("window_start") != width_us, F.lit(True)),
        ),
    ]
    flags = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in checks])
    per_row = candles.select(
        "symbol", "window_start", F.explode(F.filter(flags, lambda x: x.isNotNull())).alias("law")
    )
    duplicates = (
        candles.groupBy("symbol", "window_start")
        .count()
        .where(F.col("count") > 1)
        .select("symbol", "window_start", F.lit("duplicate_key").alias("law"))
    )
    return per_row.unionByName(duplicates).distinct()


def select_candles(df: DataFrame) -> DataFrame:
    return df.select(*CANDLE_COLUMNS)
