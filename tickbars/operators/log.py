"""Operators over the trade log: a table of messages shaped like Spark's Kafka source.

Columns are ``key, value, topic, partition, offset, timestamp``; ``(topic,
partition, offset)`` names a message.  Everything here is a DataFrame
transform; the only shuffles are the aggregates and joins each report needs,
keyed so that no single log partition becomes one task:

* per-partition scans that need offset order (gaps, disorder) split each log
  partition into fixed offset blocks, work on blocks in parallel and combine
  the small per-block summaries;
* joins between the log and the delivery reports are shuffled equi-joins on
  the full message id, which spreads evenly however hot a symbol or a
  partition is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickbars.functions.time import epoch_millis
from tickbars.operators import wire
from tickbars.sources.tables import stored

DEFAULT_TOPIC = "trades"
# Offsets per block for the blocked scans: large enough that the per-block
# summary is tiny next to the log, small enough that a block is one task's work.
OFFSET_BLOCK = 1 << 20


def topic_rows(log: DataFrame, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Rows of one topic (exact text), all columns unchanged."""
    return log.where(F.col("topic") == F.lit(topic))


def decoded_trades(log: DataFrame, topic: str = DEFAULT_TOPIC, mode: str = wire.PERMISSIVE) -> DataFrame:
    """Decoded trades of one topic with partition, offset and the log time in epoch ms."""
    rows = topic_rows(log, topic)
    return wire.decode_log(rows, mode, keep=["topic", "partition", "offset"])


def log_millis(ts: Column | str = "log_time") -> Column:
    """Epoch milliseconds of a log append time (microseconds truncated)."""
    return epoch_millis(ts)


def trades_with_log_time(log: DataFrame, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Permissively decoded trades of ``topic`` with ``log_ms``, the append time in epoch ms."""
    rows = topic_rows(log, topic).withColumnRenamed("timestamp", "log_time")
    decoded = wire.decode_log(rows, wire.PERMISSIVE, keep=["topic", "partition", "offset", "log_time"])
    return decoded.withColumn("log_ms", log_millis("log_time")).drop("log_time")


# ---------------------------------------------------------------- log health


def offset_gaps(log: DataFrame) -> DataFrame:
    """Per (topic, partition): rows, offset extremes, missing offsets and gap count.

    A gap is a pair of consecutive present offsets more than one apart, so the
    gap count is the number of runs of consecutive offsets minus one.  A run
    starts at each offset whose predecessor is absent; that is found with a
    left anti-join of the distinct offsets against themselves shifted by one,
    a shuffled join on the full message id that spreads evenly.
    """
    stats = log.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
    )
    present = log.select("topic", "partition", "offset").where(F.col("offset").isNotNull()).distinct()
    previous = present.select("topic", "partition", (F.col("offset") + F.lit(1)).alias("offset"))
    starts = present.join(previous, ["topic", "partition", "offset"], "left_anti")
    runs = starts.groupBy("topic", "partition").agg(F.count(F.lit(1)).alias("runs"))
    return stats.join(runs, ["topic", "partition"], "left").select(
        "topic",
        "partition",
        "rows",
        "min_offset",
        "max_offset",
        (F.col("max_offset") - F.col("min_offset") + F.lit(1) - F.col("rows")).alias("missing"),
        F.greatest(F.coalesce(F.col("runs"), F.lit(0)) - F.lit(1), F.lit(0)).cast("bigint").alias("gaps"),
    )


def duplicate_payloads(log: DataFrame) -> DataFrame:
    """Per (topic, value) written two or more times: copies and offset extremes."""
    return (
        log.where(F.col("value").isNotNull())
        .groupBy("topic", "value")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("offset").alias("first_offset"),
            F.max("offset").alias("last_offset"),
        )
        .where(F.col("copies") >= 2)
    )


def prior_max(rows: DataFrame, group: str, order: str, value: str, block: int = OFFSET_BLOCK) -> DataFrame:
    """Add ``prior_max``: the largest ``value`` among rows of the same ``group`` at a smaller ``order``.

    A running maximum over a whole log partition would put the partition in
    one task.  Instead the order is cut into blocks: each block's maximum is
    computed in parallel, a running maximum over those few block summaries
    gives every block the maximum of all earlier blocks, and the running
    maximum inside a block (partitioned by group and block) finishes the job.
    Rows with equal ``order`` do not see each other.
    """
    blocked = rows.withColumn("_block", F.floor(F.col(order) / F.lit(block)).cast("long"))
    per_block = blocked.groupBy(group, "_block").agg(F.max(value).alias("_block_max"))
    before = per_block.withColumn(
        "_before_block",
        F.max("_block_max").over(
            Window.partitionBy(group).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
        ),
    ).select(group, "_block", "_before_block")
    inside = F.max(value).over(
        Window.partitionBy(group, "_block").orderBy(order).rangeBetween(Window.unboundedPreceding, -1)
    )
    joined = blocked.withColumn("_inside", inside).join(before, [group, "_block"], "left")
    return joined.withColumn("prior_max", F.greatest("_inside", "_before_block")).drop(
        "_block", "_inside", "_before_block"
    )


def disorder(trades: DataFrame, block: int = OFFSET_BLOCK) -> DataFrame:
    """Per partition: trades, how many run behind an earlier offset's time, and the largest shortfall."""
    scanned = prior_max(trades.select("partition", "offset", "timestamp"), "partition", "offset", "timestamp", block)
    behind = F.col("timestamp") < F.col("prior_max")
    return scanned.groupBy("partition").agg(
        F.count(F.lit(1)).alias("decoded"),
        F.count(F.when(behind, F.lit(1))).alias("out_of_order"),
        F.coalesce(F.max(F.when(behind, F.col("prior_max") - F.col("timestamp"))), F.lit(0))
        .cast("bigint")
        .alias("max_regress_ms"),
    )


# ---------------------------------------------------------------- delivery reports


def delivery_audit(reports: DataFrame, log: DataFrame) -> DataFrame:
    """Per (topic, partition): delivered and failed reports, log rows and log rows without a report."""
    by_report = reports.groupBy("topic", "partition").agg(
        F.count(F.when(F.col("error").isNull(), F.lit(1))).alias("delivered"),
        F.count(F.when(F.col("error").isNotNull(), F.lit(1))).alias("failed"),
    )
    reported = reports.where(F.col("offset").isNotNull()).select("topic", "partition", "offset").distinct()
    unreported = log.join(reported, ["topic", "partition", "offset"], "left_anti")
    by_log = log.groupBy("topic", "partition").agg(F.count(F.lit(1)).alias("log_rows"))
    by_unreported = unreported.groupBy("topic", "partition").agg(F.count(F.lit(1)).alias("unreported"))
    # Null partitions (failed reports) must group together, so join null-safely.
    keys = ["topic", "partition"]
    merged = by_report.join(by_log, _null_safe(by_report, by_log, keys), "full_outer").select(
        *[F.coalesce(by_report[k], by_log[k]).alias(k) for k in keys], "delivered", "failed", "log_rows"
    )
    merged = merged.join(by_unreported, _null_safe(merged, by_unreported, keys), "left").select(
        *[merged[k] for k in keys], "delivered", "failed", "log_rows", "unreported"
    )
    return merged.select(
        "topic",
        "partition",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("delivered", "failed", "log_rows", "unreported")],
    )


def _null_safe(left: DataFrame, right: DataFrame, keys: list[str]) -> Column:
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def delivery_reconcile(reports: DataFrame, log: DataFrame) -> DataFrame:
    """Each log row matched to its delivered report, plus delivered reports with no log row.

    One full outer join on (topic, partition, offset): a shuffle of both sides
    on the message id, evenly spread.
    """
    delivered = reports.where(F.col("error").isNull()).select(
        "topic", "partition", "offset", "msg_id", F.lit(True).alias("_reported")
    )
    rows = log.select("topic", "partition", "offset", F.lit(True).alias("_logged"))
    joined = rows.join(delivered, ["topic", "partition", "offset"], "full_outer")
    status = (
        F.when(F.col("_logged").isNull(), F.lit("missing_from_log"))
        .when(F.col("_reported").isNull(), F.lit("unreported"))
        .otherwise(F.lit("matched"))
    )
    return joined.select("topic", "partition", "offset", "msg_id", status.alias("status"))


def counted_messages(rows: DataFrame, reports: DataFrame) -> DataFrame:
    """(topic, partition, offset, counted): whether a message stands for a trade of its own.

    A message that a delivery report confirms always does.  Of equal payloads in one
    partition without any such report, only the first does: the others are retries.
    """
    place = ["topic", "partition", "offset"]
    confirmed = reports.where("error is null and offset is not null").select(*place).distinct().withColumn("confirmed", F.lit(True))
    known = rows.select(*place, F.sha2("value", 256).alias("payload")).join(confirmed, place, "left")
    group = ["topic", "partition", "payload"]
    groups = known.groupBy(*group).agg(F.max("confirmed").alias("any_confirmed"), F.min("offset").alias("first"))
    first = F.col("any_confirmed").isNull() & (F.col("offset") == F.col("first"))
    return known.join(groups, group).select(*place, (F.col("confirmed").isNotNull() | first).alias("counted"))


def delivery_failures(reports: DataFrame) -> DataFrame:
    """Messages none of whose reports is a delivery: attempts, and the latest report's error and topic.

    The latest report is the one with the largest ``reported_at``, ties going to
    the smallest error text; ``min_by`` over (negated time, error) picks it in
    the same aggregate that counts attempts.
    """
    latest_first = F.struct((-F.unix_micros("reported_at")).alias("t"), F.col("error").alias("e"))
    grouped = reports.groupBy("msg_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count(F.when(F.col("error").isNull(), F.lit(1))).alias("_delivered"),
        F.min_by(F.struct("topic", "error", "reported_at"), latest_first).alias("_last"),
    )
    return grouped.where(F.col("_delivered") == 0).select(
        "msg_id",
        F.col("_last.topic").alias("topic"),
        "attempts",
        F.col("_last.error").alias("error"),
        F.col("_last.reported_at").alias("last_reported"),
    )


# ---------------------------------------------------------------- publishing


def assign_offsets(
    messages: DataFrame,
    base: DataFrame | None,
    partitions: int,
    partition_col: str | None = None,
) -> DataFrame:
    """Give each message a log ``partition`` and a unique, growing ``offset`` within it.

    Without ``partition_col`` messages are spread round-robin inside each Spark
    partition (the null-key case).  With it, the column already holds the log
    partition and the rows of one log partition must be contiguous, in the
    wanted order, inside each Spark partition (see ``publish_keyed``).

    Offsets are dense per log partition: each Spark partition's slice of a log
    partition gets a contiguous range, after the slices of earlier Spark
    partitions and after ``base`` (the next free offset per log partition from
    earlier appends).  Only the per-slice counts, a table of Spark partitions x
    log partitions, are aggregated and joined back; the messages themselves
    are not shuffled, so offsets follow their order inside each Spark partition.
    The numbered messages are checkpointed once, so both uses read the same rows.
    """
    tagged = messages.withColumn("_task", F.spark_partition_id()).withColumn(
        "_pos", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33)
    )
    if partition_col is None:
        tagged = tagged.withColumn("partition", F.pmod(F.col("_pos"), F.lit(partitions)).cast("int"))
    elif partition_col != "partition":
        tagged = tagged.withColumn("partition", F.col(partition_col).cast("int"))
    # Pin the numbering: the counts and the messages must see the same
    # positions, and a recomputed task must not renumber rows.  The checkpoint
    # goes to the session's shared checkpoint folder and cuts the lineage.
    tagged = tagged.checkpoint(eager=True)
    slices = tagged.groupBy("partition", "_task").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first")
    )
    earlier = Window.partitionBy("partition").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    starts = slices.withColumn("_start", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    if base is not None:
        starts = starts.join(base, "partition", "left").withColumn(
            "_start", F.col("_start") + F.coalesce(F.col("next_offset"), F.lit(0))
        )
    starts = stored(starts.select("partition", "_task", "_start", "_first"), "offset-slices")
    if partition_col is None:
        rank = F.floor(F.col("_pos") / F.lit(partitions))
    else:
        rank = F.col("_pos") - F.col("_first")
    out = tagged.join(starts, ["partition", "_task"], "left")
    return out.withColumn("offset", (F.col("_start") + rank).cast("long")).drop("_task", "_pos", "_start", "_first")


def keyed_order(messages: DataFrame, partitions: int, order: list[str], slices: int | None = None) -> DataFrame:
    """Messages with ``partition`` from their key, range-partitioned by (partition, order) and sorted.

    Each Spark partition then holds a contiguous stretch of one or more log
    partitions in the wanted order, so ``assign_offsets`` can number them
    without moving rows again.  A hot key spreads over several Spark
    partitions because the range split includes the order columns.
    """
    keyed = messages.withColumn("partition", key_partition(F.col("key"), partitions))
    n = slices or messages.sparkSession.conf.get("spark.sql.shuffle.partitions")
    ranged = keyed.repartitionByRange(int(n), F.col("partition"), *[F.col(c).asc_nulls_last() for c in order])
    return ranged.sortWithinPartitions("partition", *[F.col(c).asc_nulls_last() for c in order])


def next_offsets(log: DataFrame, topic: str) -> DataFrame:
    """Next free offset per partition of ``topic`` in an existing log table."""
    return (
        topic_rows(log, topic)
        .groupBy("partition")
        .agg((F.max("offset") + F.lit(1)).alias("next_offset"))
    )


def key_partition(key: Column, partitions: int) -> Column:
    """Partition of a keyed message: a hash of the key bytes modulo the partition count."""
    return F.pmod(F.xxhash64(key), F.lit(partitions)).cast("int")
