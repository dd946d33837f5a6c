"""Jobs over the trade log and the producer's delivery reports.

Each function takes ``(spark, tables_dir)`` and returns a DataFrame.  Jobs that
keep a table (a quarantine, an archive, a log, a candle table) write it in a
fresh folder under the session's shared folder and return what they wrote.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickbars.functions import avro
from tickbars.functions.time import MINUTE_MS, event_time, utc_day_of, window_start_ms
from tickbars.operators import candle_table, candles, neighbours, trade_history, wire
from tickbars.operators import log as log_ops
from tickbars.schemas import CANDLE_COLUMNS, LOG_RECORD
from tickbars.sources import log_table
from tickbars.sources.tables import new_output_dir, read_table, stored

DEFAULT_TOPIC = log_ops.DEFAULT_TOPIC


def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "trade_log")


def _reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "delivery_reports")


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "trade_records")


# ---------------------------------------------------------------- Avro


def avro_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each trade record's bare Avro datum, keyed by ``seq``."""
    return wire.encode_trades(_records(spark, tables_dir), keep=["seq"])


def avro_decode(spark: SparkSession, tables_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Decoded trades of one topic; any payload that does not decode fails the job."""
    return log_ops.decoded_trades(_log(spark, tables_dir), topic, wire.FAILFAST)


def decode_with_quarantine(spark: SparkSession, log: DataFrame, topic: str = DEFAULT_TOPIC) -> tuple[DataFrame, DataFrame]:
    """Permissively decoded trades of ``topic`` and the stored quarantine of undecodable rows.

    Payloads are decoded once: every non-null row is written with its decode
    result to the shared folder, partitioned by ``decoded``, and both sides are
    read back from there (the quarantine keeps the payload bytes and the
    reason, so it can be counted and replayed).
    """
    rows = log_ops.topic_rows(log, topic)
    path = new_output_dir(spark, "decoded-log")
    decoded = wire.with_decoded(rows)
    err = F.col(f"{wire.DECODED}.error")
    judged = decoded.select(
        "topic", "partition", "offset",
        F.when(err.isNotNull(), F.col("value")).alias("value"),
        err.alias("error"),
        *[F.col(f"{wire.DECODED}.{c}").alias(c) for c in wire.TRADE_COLUMNS],
        err.isNull().alias("decoded"),
    )
    judged.write.mode("overwrite").partitionBy("decoded").parquet(path)
    # Each filter prunes to one folder.
    stored = spark.read.schema(judged.schema).parquet(path)
    trades = stored.where(F.col("decoded")).select("topic", "partition", "offset", *wire.TRADE_COLUMNS)
    quarantine = stored.where(~F.col("decoded")).select("topic", "partition", "offset", "value", "error")
    return trades, quarantine


def avro_decode_permissive(spark: SparkSession, tables_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Decoded trades of one topic; undecodable payloads go to a quarantine table instead."""
    trades, _ = decode_with_quarantine(spark, _log(spark, tables_dir), topic)
    return trades


def avro_roundtrip_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per (topic, status): null, undecodable, same bytes after re-encoding, or differs."""
    return wire.roundtrip_status(_log(spark, tables_dir)).groupBy("topic", "status").agg(
        F.count(F.lit(1)).alias("rows")
    )


# ---------------------------------------------------------------- publishing and reading


def messages_of(trades: DataFrame) -> DataFrame:
    """One null-key message per trade."""
    encoded = avro.with_encoded(trades.select(*wire.TRADE_COLUMNS), keep=[])
    return encoded.select(F.lit(None).cast("binary").alias("key"), "value")


def keyed_messages_of(trades: DataFrame, order: list[str]) -> DataFrame:
    """One message per trade, keyed by symbol, with the columns that order a key's messages."""
    encoded = avro.with_encoded(trades.select(*wire.TRADE_COLUMNS, *order), keep=["symbol", *order])
    return encoded.select(F.encode(F.col("symbol"), "UTF-8").alias("key"), "value", *order)


def publish(trades: DataFrame, path: str, topic: str = DEFAULT_TOPIC, partitions: int = 8) -> DataFrame:
    """Append every trade as a null-key message to the log table at ``path``; returns the append report."""
    return log_table.append(messages_of(trades), path, topic, partitions)


def publish_keyed(
    trades: DataFrame, path: str, order: list[str], topic: str = DEFAULT_TOPIC, partitions: int = 8
) -> DataFrame:
    """Append trades keyed by symbol, each key's messages in ``order`` within its partition."""
    ordered = log_ops.keyed_order(keyed_messages_of(trades, order), partitions, order)
    return log_table.append(ordered.drop(*order), path, topic, partitions, keyed=True)


def publish_to_kafka(
    trades: DataFrame,
    bootstrap: str,
    topic: str = DEFAULT_TOPIC,
    order: list[str] | None = None,
    client_id: str | None = None,
) -> None:
    """Publish every trade to a Kafka topic: with null keys, or with ``order`` keyed by symbol in that order.

    A broker keeps the order in which messages reach it, so one task sends all messages
    of a key; it streams them from a sort that spills, and its time bounds the job's.
    """
    messages = messages_of(trades)
    if order:
        by_key = keyed_messages_of(trades, order).repartition("key")
        messages = by_key.sortWithinPartitions(*[F.col(c).asc_nulls_last() for c in order])
    log_table.write_kafka(messages, bootstrap, topic, client_id)


def _published(spark: SparkSession, path: str) -> DataFrame:
    return log_table.read_log(spark, path).select(*log_table.MESSAGE_COLUMNS)


def log_publish(spark: SparkSession, tables_dir: str, topic: str = DEFAULT_TOPIC, partitions: int = 8) -> DataFrame:
    """Every trade record published to a fresh log table with a null key."""
    path = new_output_dir(spark, "log")
    publish(_records(spark, tables_dir), path, topic, partitions).write.parquet(f"{path}-report")
    return _published(spark, path)


def log_publish_keyed(
    spark: SparkSession, tables_dir: str, topic: str = DEFAULT_TOPIC, partitions: int = 8
) -> DataFrame:
    """Every trade record published keyed by symbol, in ``seq`` order within each partition."""
    path = new_output_dir(spark, "log-keyed")
    publish_keyed(_records(spark, tables_dir), path, ["seq"], topic, partitions).write.parquet(f"{path}-report")
    return _published(spark, path)


def topic_rekey(
    spark: SparkSession, tables_dir: str, topic: str = DEFAULT_TOPIC, new_topic: str = "trades-by-symbol", partitions: int = 8
) -> DataFrame:
    """The relay's log moved to a topic keyed by symbol, with each message's old and new place.

    Messages of a symbol keep their order of log time.  Payloads that do not decode are
    set aside, and the messages written are counted per partition.
    """
    path = new_output_dir(spark, "rekeyed-log")
    rows = log_ops.topic_rows(read_table(spark, tables_dir, "relay_log"), topic)
    judged = wire.with_decoded(rows).select(
        *LOG_RECORD.fieldNames(), *[F.col(f"{wire.DECODED}.{name}").alias(name) for name in ("error", "symbol")]
    )
    judged = stored(judged, "judged-messages")
    judged.where("error is not null").select("topic", "partition", "offset", "value", "error").write.parquet(f"{path}-quarantine")
    messages = judged.where("error is null").select(
        F.encode(F.col("symbol"), "UTF-8").alias("key"),
        "value",
        F.lit(new_topic).alias("topic"),
        "timestamp",
        F.col("partition").alias("old_partition"),
        F.col("offset").alias("old_offset"),
    )
    ordered = log_ops.keyed_order(messages, partitions, ["timestamp", "old_partition", "old_offset"])
    placed = log_ops.assign_offsets(ordered, None, partitions, partition_col="partition")
    placed.write.parquet(path)
    moved = spark.read.schema(placed.schema).parquet(path)
    moved.groupBy("topic", "partition").count().write.parquet(f"{path}-report")
    return moved.select("old_partition", "old_offset", *log_table.MESSAGE_COLUMNS)


def log_scan(spark: SparkSession, tables_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """All rows of one topic, every column unchanged."""
    return log_ops.topic_rows(_log(spark, tables_dir), topic)


def archive(log: DataFrame, path: str) -> None:
    """Write the log under ``topic=/day=`` folders, replacing only the (topic, day) folders present.

    Re-running over the same rows rewrites the same folders with the same
    rows, so the archive is unchanged.
    """
    (
        log.withColumn("day", utc_day_of("timestamp"))
        .hint("rebalance", "topic", "day")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("topic", "day")
        .parquet(path)
    )


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    columns = T.StructType([*LOG_RECORD.fields, T.StructField("day", T.DateType())])
    return spark.read.schema(columns).parquet(path).select(*LOG_RECORD.fieldNames(), "day")


def log_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole log archived by topic and UTC day of append time, read back."""
    path = new_output_dir(spark, "log-archive")
    archive(_log(spark, tables_dir), path)
    return read_archive(spark, path)


# ---------------------------------------------------------------- log health


def log_offset_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return log_ops.offset_gaps(_log(spark, tables_dir))


def log_duplicate_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return log_ops.duplicate_payloads(_log(spark, tables_dir))


def log_disorder(spark: SparkSession, tables_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Per partition of ``topic``: how far trade time runs behind earlier offsets."""
    return log_ops.disorder(log_ops.decoded_trades(_log(spark, tables_dir), topic))


def late_trade_report(spark: SparkSession, tables_dir: str, topic: str = DEFAULT_TOPIC, late_ms: int = 60_000) -> DataFrame:
    """Per symbol: decoded trades, those appended more than ``late_ms`` after trade time, and the largest lag."""
    trades = log_ops.trades_with_log_time(_log(spark, tables_dir), topic)
    lag = F.col("log_ms") - F.col("timestamp")
    return trades.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("trades"),
        F.count(F.when(lag > F.lit(late_ms), F.lit(1))).alias("late"),
        F.max(lag).alias("max_lag_ms"),
    )


def future_trade_report(spark: SparkSession, tables_dir: str, topic: str = DEFAULT_TOPIC, lead_ms: int = 60_000) -> DataFrame:
    """Trades stamped more than ``lead_ms`` after they were appended to the log."""
    trades = log_ops.trades_with_log_time(_log(spark, tables_dir), topic)
    lead = F.col("timestamp") - F.col("log_ms")
    return trades.where(lead > F.lit(lead_ms)).select(
        "partition", "offset", "symbol", candles.is_valid_trade().alias("valid"), lead.alias("lead_ms")
    )


def approx_log_lag_quantiles(spark: SparkSession, tables_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    from tickbars.operators import sketches

    return sketches.lag_quantiles(log_ops.trades_with_log_time(_log(spark, tables_dir), topic))


# ---------------------------------------------------------------- delivery reports


def delivery_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return log_ops.delivery_audit(_reports(spark, tables_dir), _log(spark, tables_dir))


def delivery_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return log_ops.delivery_reconcile(_reports(spark, tables_dir), _log(spark, tables_dir))


def delivery_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return log_ops.delivery_failures(_reports(spark, tables_dir))


# ---------------------------------------------------------------- candle table from the log


def log_candles(trades: DataFrame) -> DataFrame:
    """One-minute candles of decoded log trades; ties in time broken by (partition, offset)."""
    return candles.ohlcv(candles.valid_trades(trades), tiebreak=candles.log_order())


def backfill(spark: SparkSession, log: DataFrame, table_path: str, history: str, topic: str = DEFAULT_TOPIC) -> None:
    """Decode ``log`` into the trade history at ``history``, build its candles and write their days.

    Payloads that do not decode are kept aside in the history.
    """
    trade_history.load(log_ops.topic_rows(log, topic), history, "backfill")
    candle_table.write_days(log_candles(trade_history.trades(spark, history)), table_path)


def candle_backfill(spark: SparkSession, tables_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Candles of the whole log written as a day-partitioned table, read back."""
    path = new_output_dir(spark, "candles")
    backfill(spark, _log(spark, tables_dir), path, f"{path}-history", topic)
    return candle_table.read_candles(spark, path)


def retry_free_candles(spark: SparkSession, tables_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Candles of the whole log in which messages written again by producer retries count once."""
    trades, _ = decode_with_quarantine(spark, _log(spark, tables_dir), topic)
    payloads = _log(spark, tables_dir).where(F.col("value").isNotNull())
    counted = log_ops.counted_messages(log_ops.topic_rows(payloads, topic), _reports(spark, tables_dir))
    judged = candles.valid_trades(trades).join(counted, ["topic", "partition", "offset"])
    minute = window_start_ms("timestamp", MINUTE_MS)
    left_out = (
        judged.where(~F.col("counted"))
        .groupBy("symbol", event_time(minute).alias("window_start"))
        .agg(F.count(F.lit(1)).alias("left_out"))
    )
    found = log_candles(judged.where("counted").drop("counted"))
    return found.join(left_out, ["symbol", "window_start"], "left").select(
        *CANDLE_COLUMNS, F.coalesce("left_out", F.lit(0)).cast("long").alias("left_out")
    )


def rerun_days(spark: SparkSession, history: str, table_path: str, days: Sequence[date]) -> None:
    """Recompute the candles of these UTC days from the trade history and replace those days only."""
    candle_table.write_days(log_candles(trade_history.trades(spark, history, days)), table_path)


def candle_backfill_rerun(spark: SparkSession, tables_dir: str, day: date = date(2026, 3, 3)) -> DataFrame:
    """Backfill the whole log, then rerun one day twice; the table must equal a single backfill."""
    path = new_output_dir(spark, "candles")
    backfill(spark, _log(spark, tables_dir), path, f"{path}-history")
    rerun_days(spark, f"{path}-history", path, [day])
    rerun_days(spark, f"{path}-history", path, [day])
    return candle_table.read_candles(spark, path)


def upsert_new_rows(
    spark: SparkSession, new_rows: DataFrame, table_path: str, history: str, name: str, topic: str = DEFAULT_TOPIC
) -> None:
    """Add ``new_rows`` to the trade history as load ``name`` and merge the candles they touch into the table.

    Only the new rows are decoded.  Touched candles are recomputed from all their trades,
    read from the days that the new rows fall on.
    """
    trade_history.load(log_ops.topic_rows(new_rows, topic), history, name)
    added = candles.valid_trades(trade_history.trades(spark, history, name=name))
    minute = window_start_ms("timestamp", MINUTE_MS).alias("_minute")
    touched = added.select("symbol", minute).distinct()
    days = [r["day"] for r in added.select("day").distinct().collect()]
    affected = trade_history.trades(spark, history, days).withColumn("_minute", minute).join(touched, ["symbol", "_minute"], "left_semi")
    candle_table.merge(spark, table_path, log_candles(affected.drop("_minute")))


def candle_table_upsert(spark: SparkSession, tables_dir: str, cut: str = "2026-03-03 12:00:00") -> DataFrame:
    """Backfill the rows appended before ``cut`` (UTC), then merge in the candles the later rows touch."""
    log = _log(spark, tables_dir)
    cut_us = F.lit(_utc_micros(cut))
    path = new_output_dir(spark, "candles")
    backfill(spark, log.where(F.unix_micros("timestamp") < cut_us), path, f"{path}-history")
    upsert_new_rows(spark, log.where(F.unix_micros("timestamp") >= cut_us), path, f"{path}-history", "later")
    return candle_table.read_candles(spark, path)


def trade_history_load(spark: SparkSession, tables_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Both message logs loaded into one trade history, a day of log time after the other, the last one twice."""
    path = new_output_dir(spark, "trade-history")
    named = [read_table(spark, tables_dir, n).withColumn("source", F.lit(n)) for n in ("trade_log", "relay_log")]
    logs = log_ops.topic_rows(named[0].unionByName(named[1]), topic).withColumn("appended", utc_day_of("timestamp"))
    days = sorted(r["appended"] for r in logs.select("appended").distinct().collect())
    for day in days + days[-1:]:
        trade_history.load(logs.where(F.col("appended") == F.lit(day)), path, day.isoformat())
    if not days:
        trade_history.load(logs, path, "empty")
    return trade_history.trades(spark, path).select("source", "partition", "offset", "day", *wire.TRADE_COLUMNS)


def relay_price_check(spark: SparkSession, tables_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Every relayed trade next to the latest direct trade of its symbol at that time."""
    direct, relayed = (
        log_ops.decoded_trades(read_table(spark, tables_dir, name), topic).where(neighbours.finite_trade())
        for name in ("trade_log", "relay_log")
    )
    rows = relayed.select("partition", "offset", "symbol", "timestamp", "price")
    priced = direct.withColumnsRenamed({"price": "direct_price"}).withColumn("direct_time", F.col("timestamp"))
    found = neighbours.latest_before(rows, priced, ["partition", "offset"], ["direct_price", "direct_time"])
    return found.select(
        *rows.columns,
        "latest.direct_price",
        (F.col("timestamp") - F.col("latest.direct_time")).alias("age_ms"),
        (F.col("price") / F.col("latest.direct_price") - 1).alias("deviation"),
    )


def _utc_micros(text: str) -> int:
    from datetime import datetime, timezone

    return int(datetime.fromisoformat(text).replace(tzinfo=timezone.utc).timestamp() * 1_000_000)


# Reference SQL (DuckDB, tables registered as views under their names).
LOG_SCAN_SQL = "SELECT key, value, topic, \"partition\", \"offset\", \"timestamp\" FROM trade_log WHERE topic = 'trades'"

LOG_ARCHIVE_SQL = """
SELECT key, value, topic, "partition", "offset", "timestamp", CAST("timestamp" AS DATE) AS day FROM trade_log
"""

LOG_OFFSET_GAPS_SQL = """
WITH d AS (SELECT DISTINCT topic, "partition", "offset" FROM trade_log),
g AS (SELECT topic, "partition",
             count(*) FILTER (WHERE nxt - "offset" > 1) AS gaps
      FROM (SELECT *, lead("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS nxt FROM d)
      GROUP BY 1, 2)
SELECT t.topic, t."partition", count(*) AS "rows", min("offset") AS min_offset, max("offset") AS max_offset,
       max("offset") - min("offset") + 1 - count(*) AS missing, any_value(g.gaps) AS gaps
FROM trade_log t JOIN g ON t.topic = g.topic AND t."partition" = g."partition"
GROUP BY 1, 2
"""

LOG_DUPLICATE_PAYLOADS_SQL = """
SELECT topic, value, count(*) AS copies, min("offset") AS first_offset, max("offset") AS last_offset
FROM trade_log WHERE value IS NOT NULL GROUP BY topic, value HAVING count(*) >= 2
"""

DELIVERY_AUDIT_SQL = """
WITH r AS (SELECT topic, "partition", count(*) FILTER (WHERE error IS NULL) AS delivered,
                  count(*) FILTER (WHERE error IS NOT NULL) AS failed FROM delivery_reports GROUP BY 1, 2),
l AS (SELECT topic, "partition", count(*) AS log_rows,
             count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM delivery_reports d WHERE d.topic = t.topic
                 AND d."partition" = t."partition" AND d."offset" = t."offset")) AS unreported
      FROM trade_log t GROUP BY 1, 2)
SELECT coalesce(r.topic, l.topic) AS topic, coalesce(r."partition", l."partition") AS "partition",
       coalesce(delivered, 0) AS delivered, coalesce(failed, 0) AS failed,
       coalesce(log_rows, 0) AS log_rows, coalesce(unreported, 0) AS unreported
FROM r FULL OUTER JOIN l ON r.topic = l.topic AND r."partition" IS NOT DISTINCT FROM l."partition"
"""

DELIVERY_RECONCILE_SQL = """
WITH d AS (SELECT topic, "partition", "offset", msg_id FROM delivery_reports WHERE error IS NULL)
SELECT coalesce(t.topic, d.topic) AS topic, coalesce(t."partition", d."partition") AS "partition",
       coalesce(t."offset", d."offset") AS "offset", d.msg_id,
       CASE WHEN t.topic IS NULL THEN 'missing_from_log' WHEN d.topic IS NULL THEN 'unreported' ELSE 'matched' END AS status
FROM (SELECT topic, "partition", "offset" FROM trade_log) t
FULL OUTER JOIN d ON t.topic = d.topic AND t."partition" = d."partition" AND t."offset" = d."offset"
"""

DELIVERY_FAILURES_SQL = """
SELECT msg_id, arg_min(topic, (-epoch_us(reported_at), error)) AS topic, count(*) AS attempts,
       arg_min(error, (-epoch_us(reported_at), error)) AS error, max(reported_at) AS last_reported
FROM delivery_reports GROUP BY msg_id HAVING count(*) FILTER (WHERE error IS NULL) = 0
"""

COUNTED_MESSAGES_SQL = """
WITH ok AS (SELECT DISTINCT topic, "partition", "offset" FROM delivery_reports WHERE error IS NULL),
l AS (SELECT t."partition", t."offset", t.value, ok.topic IS NOT NULL AS confirmed
      FROM trade_log t LEFT JOIN ok ON t.topic = ok.topic AND t."partition" = ok."partition" AND t."offset" = ok."offset"
      WHERE t.topic = 'trades' AND t.value IS NOT NULL)
SELECT "partition", "offset", confirmed OR (NOT bool_or(confirmed) OVER g AND "offset" = min("offset") OVER g) AS counted
FROM l WINDOW g AS (PARTITION BY "partition", value)
"""
