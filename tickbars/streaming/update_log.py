"""The live stream's update log as a table: every candle row with the batch that emitted it.

A running stream adds a folder per batch for ever.  So that readers need not open them
all, the folders are merged in levels: whenever a level has ``fan_in`` folders in a row,
the batch that completed them writes their rows as one folder of the next level.  After
ten thousand batches a reader opens a few dozen folders.

A batch replaces its own folder, and the merged folders it completes, when it is replayed
after a failure, so no batch counts twice.  Nothing is deleted: ``superseded`` names the
folders that readers no longer use, for the storage's own clean-up.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickbars.schemas import CANDLE, CANDLE_COLUMNS
from tickbars.sources.tables import folder_names, is_written

FAN_IN = 16


def _logged(row: T.StructType) -> T.StructType:
    return T.StructType([T.StructField("batch_id", T.LongType()), *row.fields])


def _folder(output: str, level: int, first: int) -> str:
    return f"{output}/level={level}/first={first}"


def cover(found: Iterable[tuple[int, int]], fan_in: int = FAN_IN) -> list[tuple[int, int]]:
    """The fewest of the folders ``(level, first batch)`` that hold every batch once, in order."""
    highest: dict[int, int] = {}
    for level, first in found:
        highest[first] = max(level, highest.get(first, 0))
    chosen, upto = [], 0
    for first in sorted(highest):
        if first >= upto:
            chosen.append((highest[first], first))
            upto = first + fan_in ** highest[first]
    return chosen


def _stored(spark: SparkSession, output: str) -> list[tuple[int, int]]:
    return [
        (int(level.split("=")[1]), int(first.split("=")[1]))
        for level in folder_names(spark, output, "level=")
        for first in folder_names(spark, f"{output}/{level}", "first=")
    ]


def _readable(spark: SparkSession, output: str, fan_in: int) -> list[tuple[int, int]]:
    """The folders to read; one that is just being written does not count yet."""
    found = _stored(spark, output)
    while True:
        chosen = cover(found, fan_in)
        unfinished = {f for f in chosen if not is_written(spark, _folder(output, *f))}
        if not unfinished:
            return chosen
        found = [f for f in found if f not in unfinished]


def read(spark: SparkSession, output: str, fan_in: int = FAN_IN, row: T.StructType = CANDLE) -> DataFrame:
    """Every row that the stream emitted, a candle unless ``row`` says otherwise, with its ``batch_id``."""
    chosen = _readable(spark, output, fan_in)
    if not chosen:
        return spark.createDataFrame([], _logged(row))
    return spark.read.schema(_logged(row)).parquet(*[_folder(output, *f) for f in chosen])


def superseded(spark: SparkSession, output: str, fan_in: int = FAN_IN) -> list[str]:
    """Folders whose rows readers now take from a merged one."""
    chosen = _readable(spark, output, fan_in)
    spans = [(first, first + fan_in**level, level) for level, first in chosen]
    return [
        _folder(output, level, first)
        for level, first in _stored(spark, output)
        if any(low <= first < high and level < top for low, high, top in spans)
    ]


def writer(output: str, console: int = 0, fan_in: int = FAN_IN, row: T.StructType = CANDLE) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that adds each batch to the log at ``output``.

    With ``console``, up to that many of its rows are printed, untruncated.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark, path = batch.sparkSession, _folder(output, 0, batch_id)
        rows = batch.select(F.lit(batch_id).cast("long").alias("batch_id"), *row.names)
        rows.write.mode("overwrite").parquet(path)
        if console:
            print(f"-------- batch {batch_id} --------")
            spark.read.schema(_logged(row)).parquet(path).select(*row.names).show(console, truncate=False)
        level, width = 1, fan_in
        while (batch_id + 1) % width == 0:
            start, part = batch_id + 1 - width, width // fan_in
            parts = [_folder(output, level - 1, first) for first in range(start, batch_id + 1, part)]
            merged = spark.read.schema(_logged(row)).parquet(*parts).hint("rebalance")
            merged.write.mode("overwrite").parquet(_folder(output, level, start))
            level, width = level + 1, width * fan_in

    return write


def latest(updates: DataFrame) -> DataFrame:
    """The last emitted row of every candle (highest batch id)."""
    last = F.max_by(F.struct(*CANDLE_COLUMNS[2:]), F.col("batch_id"))
    return (
        updates.groupBy("symbol", "window_start")
        .agg(last.alias("_c"))
        .select("symbol", "window_start", *[F.col(f"_c.{c}").alias(c) for c in CANDLE_COLUMNS[2:]])
    )


def revision_counts(updates: DataFrame) -> DataFrame:
    """How many batches emitted each candle, and the first and last of them."""
    return updates.groupBy("symbol", "window_start").agg(
        F.count(F.lit(1)).alias("revisions"),
        F.min("batch_id").alias("first_batch"),
        F.max("batch_id").alias("last_batch"),
    )
