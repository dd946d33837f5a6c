"""Reports over the decoded trade records: duplicates, codes, activity, rankings, sketches.

Each function takes ``(spark, tables_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickbars.operators import activity, sketches
from tickbars.sources.tables import read_table


def _trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "trade_records")


def duplicate_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.duplicate_trades(_trades(spark, tables_dir))


def condition_code_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.condition_code_counts(_trades(spark, tables_dir))


def symbol_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.symbol_activity(_trades(spark, tables_dir))


def top_symbols_by_volume(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    return activity.top_symbols_by_volume(_trades(spark, tables_dir), k)


def trade_time_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.trade_time_histogram(_trades(spark, tables_dir))


def approx_price_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.price_quantiles(_trades(spark, tables_dir))


def approx_trade_size_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.trade_size_quantiles(_trades(spark, tables_dir))


def approx_heavy_symbols(spark: SparkSession, tables_dir: str, phi: float = 0.05) -> DataFrame:
    return sketches.heavy_symbols(_trades(spark, tables_dir), phi)


def approx_distinct_price_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.distinct_price_levels(_trades(spark, tables_dir))


# Reference SQL (DuckDB, tables registered as views under their names).
_VALID = "price > 0 AND volume > 0"

DUPLICATE_TRADES_SQL = """
SELECT min(seq) AS first_seq, count(*) AS copies, symbol, "timestamp"
FROM trade_records GROUP BY trade_conditions, symbol, price, volume, "timestamp" HAVING count(*) >= 2
"""

CONDITION_CODE_COUNTS_SQL = """
SELECT code, count(*) AS occurrences, count(DISTINCT seq) AS trades
FROM (SELECT seq, unnest(trade_conditions) AS code FROM trade_records) WHERE code IS NOT NULL GROUP BY code
"""

SYMBOL_ACTIVITY_SQL = f"""
SELECT symbol, count(*) AS trades, count(*) FILTER (WHERE {_VALID}) AS valid_trades,
       coalesce(sum(volume) FILTER (WHERE {_VALID}), 0) AS volume,
       count(DISTINCT CASE WHEN {_VALID} THEN "timestamp" - ("timestamp" % 60000 + 60000) % 60000 END) AS candles,
       min("timestamp") AS first_ts, max("timestamp") AS last_ts
FROM trade_records GROUP BY symbol
"""

TOP_SYMBOLS_SQL = f"""
SELECT day, rank::INTEGER AS rank, symbol, volume FROM (
  SELECT day, symbol, volume, row_number() OVER (PARTITION BY day ORDER BY volume DESC, symbol) AS rank
  FROM (SELECT CAST(make_timestamp("timestamp" * 1000) AS DATE) AS day, symbol, sum(volume) AS volume
        FROM trade_records WHERE {_VALID} GROUP BY 1, 2))
WHERE rank <= 5
"""

TRADE_TIME_HISTOGRAM_SQL = f"""
SELECT symbol, (("timestamp" % 86400000 + 86400000) % 86400000 // 3600000)::INTEGER AS hour,
       count(*) AS trades, sum(volume) AS volume,
       count(DISTINCT CAST(make_timestamp("timestamp" * 1000) AS DATE)) AS days
FROM trade_records WHERE {_VALID} GROUP BY 1, 2
"""
