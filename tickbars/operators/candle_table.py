"""The candle table: one-minute candles stored as Parquet, partitioned by UTC day.

Backfills write with dynamic partition overwrite, so a run replaces exactly
the day partitions it computed and leaves every other day alone; Spark's file
commit swaps each day's files in at job commit, so a failed run changes
nothing.  A merge of revised candles rewrites only the days it touches:
unchanged rows of those days are carried over, revised ones replaced and new
ones added.  Because Spark cannot overwrite a folder it is reading in the same
job, the merged days are staged in the shared folder first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tickbars.functions.time import utc_day_of
from tickbars.schemas import CANDLE, CANDLE_COLUMNS
from tickbars.sources.tables import new_output_dir

KEY = ["symbol", "window_start"]
TABLE = T.StructType([*CANDLE.fields, T.StructField("day", T.DateType())])


def write_days(candles: DataFrame, path: str) -> None:
    """Write candles under ``day=YYYY-MM-DD`` folders, replacing only the days present."""
    (
        candles.select(*CANDLE_COLUMNS)
        .withColumn("day", utc_day_of("window_start"))
        .hint("rebalance", "day")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("day")
        .parquet(path)
    )


def read_candles(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(TABLE).parquet(path).select(*CANDLE_COLUMNS)


def merge(spark: SparkSession, path: str, revised: DataFrame) -> None:
    """Upsert ``revised`` candles by (symbol, window_start) into the table at ``path``.

    Days touched by the revision are rebuilt as (stored rows of those days
    without a revision) + revised rows, staged, then swapped in with a dynamic
    partition overwrite.  Days not touched are never read or written.
    """
    revised = revised.select(*CANDLE_COLUMNS).withColumn("day", utc_day_of("window_start"))
    staging = new_output_dir(spark, "candle-merge")
    revised.write.mode("overwrite").parquet(staging + "/revised")
    revised = spark.read.schema(revised.schema).parquet(staging + "/revised")
    days = revised.select("day").distinct()
    stored = spark.read.schema(TABLE).parquet(path)
    kept = stored.join(days, "day", "left_semi").join(revised.select(*KEY), KEY, "left_anti")
    merged = kept.select(*CANDLE_COLUMNS).unionByName(revised.select(*CANDLE_COLUMNS))
    merged.write.mode("overwrite").parquet(staging + "/merged")
    write_days(spark.read.schema(merged.schema).parquet(staging + "/merged"), path)
