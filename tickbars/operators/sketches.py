"""Approximate statistics with stated error: quantiles, distinct counts, heavy hitters.

Quantiles use Spark's ``percentile_approx`` (a Greenwald-Khanna summary per
group, merged across partitions), whose rank error is at most ``n / accuracy``.
Distinct counts use ``approx_count_distinct`` (HyperLogLog++).  Both are
partial aggregates: each task keeps a small summary per group and only the
summaries are shuffled, so a hot symbol costs one summary per task.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickbars.operators.candles import is_valid_trade
from tickbars.functions.time import utc_day


def accuracy_for(rank_error: float) -> int:
    """The ``percentile_approx`` accuracy that keeps rank error within ``rank_error * n``.

    Spark's summary guarantees ``n / accuracy``; a factor of four leaves room
    for merging partial summaries.
    """
    return int(math.ceil(4.0 / rank_error))


def quantile_columns(
    value: Column, qs: list[float], names: list[str], rank_error: float, cast: str | None = None
) -> list[Column]:
    approx = F.percentile_approx(value, qs, accuracy_for(rank_error))
    cols = [approx[i] for i in range(len(qs))]
    return [(c.cast(cast) if cast else c).alias(name) for c, name in zip(cols, names)]


def is_finite(c: Column) -> Column:
    return ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def price_quantiles(trades: DataFrame, rank_error: float = 0.01) -> DataFrame:
    """Per symbol and UTC day, over valid trades with a finite price: count and price percentiles."""
    rows = trades.where(is_valid_trade() & is_finite(F.col("price")))
    return rows.groupBy("symbol", utc_day("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("trades"),
        *quantile_columns(F.col("price"), [0.01, 0.25, 0.5, 0.75, 0.99], ["p01", "p25", "p50", "p75", "p99"], rank_error),
    )


def trade_size_quantiles(trades: DataFrame, rank_error: float = 0.005) -> DataFrame:
    """Per symbol over valid trades: count, total volume and volume percentiles."""
    rows = trades.where(is_valid_trade())
    return rows.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("trades"),
        F.sum("volume").alias("total_volume"),
        *quantile_columns(F.col("volume"), [0.5, 0.9, 0.99], ["q50", "q90", "q99"], rank_error),
    )


def lag_quantiles(trades: DataFrame, rank_error: float = 0.0005) -> DataFrame:
    """Per log partition: decoded trades, the exact largest lag and lag percentiles (ms).

    ``trades`` carries ``log_ms`` (append time) and ``timestamp`` (trade time).
    """
    lag = (F.col("log_ms") - F.col("timestamp")).alias("lag")
    rows = trades.select("partition", lag)
    return rows.groupBy("partition").agg(
        F.count(F.lit(1)).alias("trades"),
        F.max("lag").alias("max_lag_ms"),
        *quantile_columns(F.col("lag"), [0.5, 0.9, 0.99, 0.999], ["p50", "p90", "p99", "p999"], rank_error, "bigint"),
    )


def distinct_price_levels(trades: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Per symbol and UTC day, over valid trades: count and estimated distinct prices.

    NaN is one level (Spark hashes one canonical NaN); the HyperLogLog++
    relative standard deviation is ``relative_error``.
    """
    rows = trades.where(is_valid_trade())
    return rows.groupBy("symbol", utc_day("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("trades"),
        F.greatest(F.approx_count_distinct("price", relative_error), F.lit(1)).cast("double").alias("levels"),
    )


def heavy_symbols(trades: DataFrame, phi: float = 0.05) -> DataFrame:
    """Symbols carrying at least ``phi`` of all rows, with their row count and share.

    Per-symbol counts are a partial aggregate, so they are cheap and exact
    (an exact count is within any stated error).  The total is a one-row
    aggregate joined to every symbol count, a broadcast of one row.
    """
    counts = trades.groupBy("symbol").agg(F.count(F.lit(1)).alias("est_trades"))
    total = counts.agg(F.sum("est_trades").alias("_n")).withColumn("_k", F.lit(1))
    joined = counts.withColumn("_k", F.lit(1)).join(F.broadcast(total), "_k")
    return joined.where(F.col("est_trades") >= F.lit(phi) * F.col("_n")).select(
        "symbol", "est_trades", (F.col("est_trades") / F.col("_n")).alias("est_share")
    )
