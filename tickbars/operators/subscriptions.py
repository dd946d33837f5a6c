"""Subscribed symbols: which trades the feed was asked for at trade time.

A subscription is a symbol with the period ``[added_at, removed_at)`` it was
active; a null ``removed_at`` means still active.  The subscription list is a
small dimension (one row per symbol the feed is asked for), which Spark broadcasts
while it is within its threshold; above that the match is a shuffled equi-join on
``symbol`` with the time range as a further condition.  Symbols compare as exact text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F



def _active(subs: DataFrame) -> DataFrame:
    return subs.select(
        F.col("symbol").alias("_sub_symbol"),
        F.unix_micros("added_at").alias("_from_us"),
        F.unix_micros("removed_at").alias("_until_us"),
    )


def _match(trades: DataFrame, subs: DataFrame, how: str) -> DataFrame:
    active = _active(subs)
    # Compare in microseconds: subscription times carry microseconds, trade
    # times are whole milliseconds.
    trade_us = F.col("timestamp") * F.lit(1000)
    cond = (
        (F.col("symbol") == F.col("_sub_symbol"))
        & (trade_us >= F.col("_from_us"))
        & (F.col("_until_us").isNull() | (trade_us < F.col("_until_us")))
    )
    return trades.join(active, cond, how)


def subscribed_trades(trades: DataFrame, subs: DataFrame) -> DataFrame:
    """Trades whose symbol was subscribed when the trade happened; columns unchanged."""
    return _match(trades, subs, "left_semi")


def unsubscribed_trades(trades: DataFrame, subs: DataFrame) -> DataFrame:
    """Per symbol, trades not covered by a subscription at trade time, with first and last time."""
    missed = _match(trades, subs, "left_anti")
    return missed.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("trades"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
    )
