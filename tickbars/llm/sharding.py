"""Shuffle rows reproducibly into equal shards, with a computable place for every row.

Every row gets a global row number, and a keyed permutation of ``0 .. n-1`` turns
the number into its place in the shuffled order.  Place ``p`` lies in shard
``p mod shards`` at slot ``p div shards``, so shard sizes differ by one row at most
and slots have no gaps.  The permutation is a Feistel network over pairs of digits
whose domain is slightly larger than ``n``; a place outside is permuted again until
it falls inside (cycle walking).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickbars.llm.common import before_in_cell, integer_div, with_cells

ROUNDS = 4


def number_rows(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add ``row_number`` (from 0, without gaps) and ``row_count``.

    Rows are numbered by a hash of the ``order`` columns, then by the columns
    themselves, so numbers do not depend on files or partitions.  Rows equal in all
    of them are interchangeable.  The numbering runs per cell of the hash; only the
    row counts of the cells, a table of fixed size, are summed in one place.
    """
    keyed = with_cells(rows.drop("row_number", "row_count"), order)
    earlier = Window.orderBy("__cell").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    cells = (
        keyed.groupBy("__cell")
        .agg(F.count("*").alias("__rows"))
        .select(
            "__cell",
            F.coalesce(F.sum("__rows").over(earlier), F.lit(0)).alias("__offset"),
            F.sum("__rows").over(everything).alias("row_count"),
        )
    )
    # At most 2**CELL_BITS rows, whatever the input.
    joined = keyed.join(F.broadcast(cells), "__cell")
    return joined.withColumn(
        "row_number", F.col("__offset") + before_in_cell(F.lit(1), [], order)
    ).drop("__cell", "__hash", "__offset")


def _permuted(x: Column, high: Column, low: Column, seed: int) -> Column:
    """One pass of the Feistel network over ``0 .. high*low-1``."""

    def one_round(state: Column, key: Column) -> Column:
        left = (state["left"] + F.pmod(F.xxhash64(key, state["right"]), high)) % high
        right = (state["right"] + F.pmod(F.xxhash64(key, left, F.lit("right")), low)) % low
        return F.struct(left.alias("left"), right.alias("right"))

    keys = F.array(*[F.lit(seed * ROUNDS + i).cast("long") for i in range(ROUNDS)])
    start = F.struct(integer_div(x, low).alias("left"), (x % low).alias("right"))
    return F.aggregate(keys, start, one_round, lambda s: s["left"] * low + s["right"])


def permute(rows: DataFrame, number: str, count: str, place: str, seed: int = 1) -> DataFrame:
    """Add ``place``, the keyed permutation of ``number`` within ``0 .. count-1``.

    The network's domain has fewer than ``sqrt(count) + 1`` places outside, and a
    walk visits each of them once at most, which bounds its length exactly.
    """
    n = F.col(count).cast("long")
    high = F.floor(F.sqrt(n.cast("double"))).cast("long") + 1
    sized = rows.withColumn("__high", high).withColumn(
        "__low", integer_div(n + F.col("__high") - 1, F.col("__high")).cast("long")
    )
    high, low = F.col("__high"), F.col("__low")
    first = sized.withColumn("__first", _permuted(F.col(number).cast("long"), high, low, seed))
    walked = F.aggregate(
        F.sequence(F.lit(1).cast("long"), F.greatest(high * low - n, F.lit(1))),
        F.col("__first"),
        lambda at, _: F.when(at < n, at).otherwise(_permuted(at, high, low, seed)),
    )
    return first.withColumn(place, F.when(F.col("__first") < n, F.col("__first")).otherwise(walked)).drop(
        "__high", "__low", "__first"
    )


def shard_rows(rows: DataFrame, shards: int, order: Sequence[str], seed: int = 1) -> DataFrame:
    """Add ``shard`` (0 to ``shards - 1``) and ``slot`` (from 0) to every row.

    ``order`` names columns that tell rows apart.  Nulls in them are values like any
    other, repeated rows get places of their own, an empty input gives an empty
    result, and input columns named ``shard`` or ``slot`` are replaced.
    """
    numbered = number_rows(rows.drop("shard", "slot"), order)
    placed = permute(numbered, "row_number", "row_count", "__place", seed)
    return placed.select(
        *[c for c in placed.columns if c not in ("__place", "row_number", "row_count")],
        (F.col("__place") % shards).cast("int").alias("shard"),
        integer_div(F.col("__place"), F.lit(shards)).cast("long").alias("slot"),
    )
