"""All trades in one true time order, numbered without gaps, as a replay for back-tests.

Trades are range-partitioned and sorted once and written in that order, so the files'
names follow the order too.  Each row stores its place within its file's part; a table
with one row per part says where the part starts, which gives the position in the whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

ORDER = ["timestamp", "seq"]


def store(trades: DataFrame, path: str) -> None:
    """Write ``trades`` ordered by (timestamp, seq)."""
    at = trades.columns.index("timestamp")

    def waits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Add the time since the row before; the first row of a part has none yet."""
        last = None
        for batch in batches:
            if batch.num_rows:
                time = batch.column(at).to_numpy()
                wait = np.diff(time, prepend=time[0] if last is None else last)
                first = np.arange(len(time)) < (last is None)
                last = time[-1]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(wait, mask=first)], [*batch.schema.names, "wait_ms"])

    ordered = trades.repartitionByRange(*ORDER).sortWithinPartitions(*ORDER)
    timed = ordered.mapInArrow(waits, trades.withColumn("wait_ms", F.lit(None).cast("long")).schema)
    part = F.spark_partition_id()
    place = F.monotonically_increasing_id() - F.shiftleft(part.cast("long"), 33)
    timed.withColumn("part", part).withColumn("place", place).write.parquet(path)


def read(spark: SparkSession, path: str) -> DataFrame:
    """The replay at ``path``: every trade with its ``position`` from 0 and the wait since the one before."""
    stored = spark.read.parquet(path)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = stored.groupBy("part").agg(F.count(F.lit(1)).alias("rows"), F.max("timestamp").alias("last"))
    starts = parts.select("part", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("start"), F.max("last").over(before).alias("came"))
    # One row per written part, however many trades there are.
    joined = stored.join(F.broadcast(starts), "part")
    wait = F.coalesce("wait_ms", F.col("timestamp") - F.col("came"), F.lit(0))
    others = [c for c in stored.columns if c not in ("part", "place", "wait_ms")]
    return joined.select((F.col("start") + F.col("place")).alias("position"), wait.cast("long").alias("wait_ms"), *others)
