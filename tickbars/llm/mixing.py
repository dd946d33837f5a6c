"""Mix sources to target weights, repeating or leaving out documents as the weights ask.

1. Sources get weights in turn and share a multiple of all words by weight; no source
   gets more than ``repeats`` times its own words, and the excess goes to the others.
2. Each source's documents stand in a fixed pseudo-random order.  Its target is cut
   into draws of equal words along that order, which starts again after its end.
3. A splitting tree deals the draws among output shards: a node's vector of draws per
   source is split between its halves as a draw without replacement would split it
   (multivariate hypergeometric), down to single shards.  Counts stay exact.
4. Each shard holds its draws' documents in an order of its own.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickbars.llm.common import before_in_cell, with_cells

WEIGHTS = (3, 1, 2)


def source_targets(
    sources: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = 1.5, repeats: int = 2
) -> DataFrame:
    """From (source, source_size) to (source, source_size, source_no, target).

    Sources are numbered by code point, null last, and take the weights in turn.
    A target that would pass ``repeats`` times the source's size stops there and the
    excess is shared again by weight; the level at which this settles is found by
    sorting the sources by the level at which each one fills up.
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    all_rows = Window.partitionBy()
    by_level = Window.orderBy("__fills_at", "source_no")
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    from_here = by_level.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    weight = F.element_at(
        F.array(*[F.lit(float(w)) for w in weights]), (F.col("source_no") % len(weights) + 1).cast("int")
    )
    ranked = (
        sources.withColumn("source_no", (F.row_number().over(in_order) - 1).cast("int"))
        .withColumn("__weight", weight)
        .withColumn("__full", F.col("source_size").cast("double") * repeats)
        .withColumn("__fills_at", F.col("__full") / F.col("__weight"))
        .withColumn("__total", F.sum("source_size").over(all_rows) * share)
    )
    level = (F.col("__total") - F.coalesce(F.sum("__full").over(before), F.lit(0.0))) / F.sum("__weight").over(from_here)
    levelled = ranked.withColumn("__level", level).withColumn(
        "__settled",
        F.min(
            F.when(F.col("__level") <= F.col("__fills_at"), F.struct("__fills_at", "source_no", "__level"))
        ).over(all_rows)["__level"],
    )
    target = F.least(F.col("__full"), F.coalesce("__settled", F.lit(float("inf"))) * F.col("__weight"))
    return levelled.select("source", "source_size", "source_no", target.alias("target"))


def _sent_left(quotas: Column, slots: Column, node: Sequence[Column], seed: int) -> Column:
    """Draws per source that go to the left half, which has ``slots`` places.

    The draws are taken one by one; each goes left with the chance that the places
    left there bear to the draws still to be dealt.
    """
    total = F.aggregate(quotas, F.lit(0).cast("long"), lambda s, q: s + q)

    def deal(state: Column, _: Column) -> Column:
        chance = F.pmod(F.xxhash64(F.lit(seed), *node, state["rest"]), F.lit(1 << 53)) / float(1 << 53)
        hit = F.when(chance * state["rest"] < state["slots"], 1).otherwise(0).cast("long")
        return F.struct(
            (state["rest"] - 1).alias("rest"), (state["slots"] - hit).alias("slots"), (state["hits"] + hit).alias("hits")
        )

    def one_source(state: Column, quota: Column) -> Column:
        start = F.struct(
            state["rest"].alias("rest"), state["slots"].alias("slots"), F.lit(0).cast("long").alias("hits")
        )
        each = F.when(quota > 0, F.sequence(F.lit(1).cast("long"), quota)).otherwise(F.array().cast("array<long>"))
        done = F.aggregate(each, start, deal)
        return F.aggregate(
            F.array(done),
            state,
            lambda s, d: F.struct(
                d["rest"].alias("rest"), d["slots"].alias("slots"), F.concat(s["lefts"], F.array(d["hits"])).alias("lefts")
            ),
        )

    start = F.struct(total.alias("rest"), slots.alias("slots"), F.array().cast("array<long>").alias("lefts"))
    return F.aggregate(quotas, start, one_source, lambda s: s["lefts"])


def deal_draws(sources: DataFrame, shards: int, seed: int) -> DataFrame:
    """From (source_no, draws) to (source_no, draw, shard), one row for each draw.

    The tree starts as one row that holds a count per source, and doubles its rows
    level by level until each holds one shard.
    """
    quotas = F.transform(F.sort_array(F.collect_list(F.struct("source_no", "draws"))), lambda s: s["draws"])
    nodes = sources.agg(quotas.alias("quotas")).select(
        "quotas",
        F.aggregate("quotas", F.lit(0).cast("long"), lambda s, q: s + q).alias("all"),
        F.lit(0).cast("long").alias("low"),
        F.lit(shards).cast("long").alias("high"),
    )
    for _ in range(math.ceil(math.log2(shards)) if shards > 1 else 0):
        middle = F.floor((F.col("low") + F.col("high")) / 2).cast("long")
        split = nodes.withColumn("middle", middle).withColumn(
            "slots",
            F.floor(F.col("all") * F.col("middle") / shards).cast("long")
            - F.floor(F.col("all") * F.col("low") / shards).cast("long"),
        )
        dealt = split.withColumn("lefts", _sent_left(F.col("quotas"), F.col("slots"), [F.col("low"), F.col("high")], seed))
        halves = F.array(
            F.struct(F.col("lefts").alias("quotas"), F.col("low").alias("low"), F.col("middle").alias("high")),
            F.struct(
                F.zip_with("quotas", "lefts", lambda q, x: q - x).alias("quotas"),
                F.col("middle").alias("low"),
                F.col("high").alias("high"),
            ),
        )
        nodes = dealt.select("all", F.explode(halves).alias("half")).select("all", "half.*").where("low < high")
    leaves = nodes.select(F.col("low").cast("int").alias("shard"), F.posexplode("quotas").alias("source_no", "taken"))
    earlier = Window.partitionBy("source_no").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    first = leaves.withColumn("first", F.coalesce(F.sum("taken").over(earlier), F.lit(0)).cast("long"))
    return first.where("taken > 0").select(
        "source_no", "shard", F.explode(F.sequence(F.col("first"), F.col("first") + F.col("taken") - 1)).alias("draw")
    )


def mix_sources(
    rows: DataFrame,
    shards: int = 16,
    weights: Sequence[float] = WEIGHTS,
    share: float = 1.5,
    repeats: int = 2,
    draws_per_shard: int = 64,
    order: Sequence[str] = ("doc_id",),
    seed: int = 1,
) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies`` to rows with ``source`` and ``size``.

    ``copies`` lists where the mix puts the row: (copy, shard, rank), empty if it is
    left out.  Rows of a shard in order of rank are its local shuffle.  Each source's
    taken words are within half a document of its target.  A null source is a source
    of its own, rows of size 0 add no words, repeated rows count each for itself, and
    an empty input gives an empty result.  Input columns with the names of added
    columns are replaced.

    Rows are joined and summed per (source, cell of the order hash), so a source that
    holds a third of all rows is spread over thousands of keys.
    """
    keyed = with_cells(rows.drop("source_size", "target", "copies"), order)
    cells = keyed.groupBy("source", "__cell").agg(F.sum("size").cast("long").alias("__words"))
    sized = source_targets(
        cells.groupBy("source").agg(F.sum("__words").alias("source_size")), weights, share, repeats
    )
    per_draw = F.sum("target").over(Window.partitionBy()) / (shards * draws_per_shard)
    sources = (
        sized.withColumn("__per_draw", per_draw)
        .withColumn(
            "draws",
            F.when(F.col("target") > 0, F.greatest(F.round(F.col("target") / F.col("__per_draw")), F.lit(1)))
            .otherwise(0)
            .cast("long"),
        )
        .drop("__per_draw")
    )
    earlier = Window.partitionBy("source").orderBy("__cell").rowsBetween(Window.unboundedPreceding, -1)
    offsets = cells.withColumn("__offset", F.coalesce(F.sum("__words").over(earlier), F.lit(0)).cast("long"))
    placed = offsets.join(sources.withColumnRenamed("source", "__source"), F.col("source").eqNullSafe(F.col("__source")))
    copies = (
        placed.withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(repeats - 1))))
        .withColumn("base", F.col("__offset") + F.col("copy") * F.col("source_size"))
        .withColumn(
            "draw",
            F.when(
                F.col("base") < F.col("target"),
                F.least(F.floor(F.col("base") * F.col("draws") / F.col("target")).cast("long"), F.col("draws") - 1),
            ),
        )
        .join(deal_draws(sources.select("source_no", "draws"), shards, seed), ["source_no", "draw"], "left")
        .groupBy("source", "__cell", "source_size", "target")
        .agg(
            F.sort_array(
                F.collect_list(F.when(F.col("shard").isNotNull(), F.struct("copy", "shard", "base")))
            ).alias("__places")
        )
        .withColumnsRenamed({"source": "__source", "__cell": "__cell_of"})
    )
    joined = keyed.withColumn("__start", before_in_cell(F.col("size"), ["source"], order)).join(
        copies, F.col("source").eqNullSafe(F.col("__source")) & (F.col("__cell") == F.col("__cell_of"))
    )
    middle = F.col("__start") + F.col("size") / 2
    taken = F.transform(
        F.filter("__places", lambda p: p["base"] + middle < F.col("target")),
        lambda p: F.struct(
            p["copy"].alias("copy"),
            p["shard"].alias("shard"),
            F.xxhash64(F.lit(seed), p["copy"], p["shard"], F.col("__hash")).alias("rank"),
        ),
    )
    return joined.withColumn("copies", taken).drop(
        "__hash", "__cell", "__cell_of", "__start", "__source", "__places"
    )


def mixed_rows(mixed: DataFrame) -> DataFrame:
    """One row per copy, each shard in one partition range and in its own order."""
    out = mixed.withColumn("__at", F.explode("copies"))
    kept = [c for c in mixed.columns if c not in ("copies", "source_size", "target", "size")]
    return (
        out.repartition(F.col("__at.shard"), F.shiftrightunsigned(F.col("__at.rank"), 60))
        .sortWithinPartitions("__at.shard", "__at.rank")
        .select(*kept)
    )
