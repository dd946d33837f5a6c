"""Helpers the training-data operators share: stored tables, ordered cells, word counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickbars.sources.tables import new_output_dir

#: A word: a run of characters other than the space and the ASCII white space 0x09 to 0x0D.
WORD = r"[^\x20\x09-\x0D]+"

#: Bits of an order hash that name a cell; rows of one group spread over 2**CELL_BITS cells.
CELL_BITS = 12


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared folder and read back.

    Later steps read the same rows even if executors are lost, and the plan
    behind them is not run again.
    """
    path = new_output_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def integer_div(a: Column, b: Column) -> Column:
    return F.call_function("div", a, b)


def word_count(text: Column) -> Column:
    """Words in ``text`` as a long; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def with_cells(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add the order hash ``__hash`` and its leading bits ``__cell``.

    Ordering rows by (cell, hash, ``order``) is one fixed pseudo-random order of
    the rows, whatever files or partitions they come in.
    """
    return rows.withColumn("__hash", F.xxhash64(*order)).withColumn(
        "__cell", F.shiftrightunsigned("__hash", 64 - CELL_BITS).cast("int")
    )


def before_in_cell(amount: Column, group: Sequence[str], order: Sequence[str]) -> Column:
    """Sum of ``amount`` over the rows before this one in its cell."""
    window = (
        Window.partitionBy(*group, "__cell")
        .orderBy("__hash", *order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.coalesce(F.sum(amount).over(window), F.lit(0)).cast("long")
