"""Feed jobs over the landed frame table.

Each function takes ``(spark, tables_dir)``, reads the tables it needs and
returns a DataFrame.  Jobs that also keep a table (a quarantine, the accepted
trades) write it under the session's shared folder and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbars.functions import avro
from tickbars.functions.time import MINUTE_MS, epoch_millis, event_time, window_start_ms
from tickbars.operators import feed
from tickbars.operators import log as log_ops
from tickbars.sources.frames import read_frames
from tickbars.sources.tables import new_output_dir, read_table


def frame_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed frame, unchanged, read with the declared frame schema."""
    return read_frames(spark, tables_dir)


def frame_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type tag, data length and a malformed flag for every landed frame."""
    return feed.parse_frames(read_frames(spark, tables_dir))


def trade_frame_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frames whose type tag is exactly 'trade'."""
    return feed.trade_frames(read_frames(spark, tables_dir))


def trade_unnest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per trade element of every trade frame, with its position."""
    return feed.unnest_trades(read_frames(spark, tables_dir))


def trade_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trade elements with the short keys renamed to trade fields."""
    return feed.normalize(read_frames(spark, tables_dir))


def schema_enforce(spark: SparkSession, tables_dir: str, strict: bool = False) -> DataFrame:
    """Split trades into accepted and rejected; both sides are written as tables.

    One pass over the frames writes accepted trades to ``accepted=true/`` and
    rejects, with their reason, to the quarantine ``accepted=false/`` under a
    fresh folder in the shared folder.  The result is read back from there.
    """
    judged = feed.enforce_schema(read_frames(spark, tables_dir), strict=strict)
    out = new_output_dir(spark, "schema-enforce")
    judged.write.mode("overwrite").partitionBy("accepted").parquet(out)
    stored = spark.read.schema(judged.schema).parquet(out)
    return stored.select("frame_id", "pos", F.col("accepted").cast("boolean").alias("accepted"), "reject_reason")


def malformed_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frames whose text is not a JSON object, written to a quarantine table."""
    out = new_output_dir(spark, "frame-quarantine")
    feed.malformed_frames(read_frames(spark, tables_dir)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def frame_type_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.frame_type_counts(read_frames(spark, tables_dir))


def trade_reject_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.reject_summary(feed.enforce_schema(read_frames(spark, tables_dir)))


def symbol_subscription(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trade records whose symbol was subscribed at trade time."""
    from tickbars.operators.subscriptions import subscribed_trades

    trades = read_table(spark, tables_dir, "trade_records")
    subs = read_table(spark, tables_dir, "subscriptions")
    return subscribed_trades(trades, subs)


def unsubscribed_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    from tickbars.operators.subscriptions import unsubscribed_trades as report

    trades = read_table(spark, tables_dir, "trade_records")
    subs = read_table(spark, tables_dir, "subscriptions")
    return report(trades, subs)


def frame_trade_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per minute of receipt: frames landed, trade frames, trades carried, accepted and malformed frames.

    Each frame is parsed once and judged element by element inside its own row
    (no explode), so the only shuffle is the per-minute aggregate.
    """
    frames = read_frames(spark, tables_dir)
    minute = event_time(window_start_ms(epoch_millis("received_at"), MINUTE_MS)).alias("minute")
    doc = feed.with_doc(frames)
    malformed = feed.is_malformed()
    is_trade = ~malformed & (feed.type_tag() == F.lit("trade"))
    items = feed.data_items()
    carried = F.when(is_trade & items.isNotNull(), F.size(items)).otherwise(F.lit(0))
    accepted = F.when(
        is_trade & items.isNotNull(),
        F.size(F.filter(items, lambda it: feed.reject_reason(it).isNull())),
    ).otherwise(F.lit(0))
    return doc.groupBy(minute).agg(
        F.count(F.lit(1)).alias("frames"),
        F.count(F.when(is_trade, F.lit(1))).alias("trade_frames"),
        F.sum(carried).cast("bigint").alias("trades"),
        F.sum(accepted).cast("bigint").alias("accepted"),
        F.count(F.when(malformed, F.lit(1))).alias("malformed"),
    )


def frames_to_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted trades of every trade frame, with frame id and position."""
    return feed.accepted_trades(feed.enforce_schema(read_frames(spark, tables_dir)))


def duplicate_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frames with an id landed more than once with the same text."""
    from tickbars.operators.activity import duplicate_frames as report

    return report(read_frames(spark, tables_dir))


def judge_and_store(spark: SparkSession, frames: DataFrame, name: str) -> tuple[DataFrame, DataFrame]:
    """Judge every trade element and malformed frame once, store both sides, return (accepted, quarantine).

    The judged rows are written once to the shared folder, partitioned by
    ``accepted``; the accepted trades and the quarantine (rejects with their
    reason) are read back from there, so the JSON is parsed a single time and
    later steps start from stored data.
    """
    out = new_output_dir(spark, name)
    judged = feed.enforce_schema(frames)
    judged.write.mode("overwrite").partitionBy("accepted").parquet(out)
    # The filters prune to one folder each.
    stored = spark.read.schema(judged.schema).parquet(out)
    accepted = stored.where(F.col("accepted")).drop("accepted", "reject_reason")
    quarantine = stored.where(~F.col("accepted")).drop("accepted")
    return accepted, quarantine


def ingest(spark: SparkSession, frames: DataFrame, log_path: str, topic: str = "trades", partitions: int = 8,
           keyed: bool = False) -> tuple[DataFrame, DataFrame]:
    """Frames to the Avro trade log: judge, quarantine rejects, encode accepted trades, append.

    Returns (append report per partition, quarantine).  Keyed ingest keys each
    message by its symbol's UTF-8 bytes and orders a symbol's trades by
    (frame_id, position) within its partition, frames without an id last.
    """
    from tickbars.plans.log_jobs import publish, publish_keyed

    accepted, quarantine = judge_and_store(spark, frames, "ingest-judged")
    if keyed:
        report = publish_keyed(accepted, log_path, ["frame_id", "pos"], topic, partitions)
    else:
        report = publish(accepted, log_path, topic, partitions)
    return report, quarantine


def ingest_to_kafka(
    spark: SparkSession,
    frames: DataFrame,
    bootstrap: str,
    topic: str = "trades",
    keyed: bool = False,
    client_id: str | None = None,
) -> DataFrame:
    """Frames to a Kafka topic: judge, publish accepted trades; returns the quarantine."""
    from tickbars.plans.log_jobs import publish_to_kafka

    accepted, quarantine = judge_and_store(spark, frames, "kafka-judged")
    publish_to_kafka(accepted, bootstrap, topic, ["frame_id", "pos"] if keyed else None, client_id=client_id)
    return quarantine


def frame_ingest(spark: SparkSession, tables_dir: str, topic: str = "trades", partitions: int = 8) -> DataFrame:
    """Every landed frame ingested onto a fresh log table with null keys; the log rows written."""
    from tickbars.sources import log_table

    path = new_output_dir(spark, "ingest-log")
    report, _ = ingest(spark, read_frames(spark, tables_dir), path, topic, partitions)
    report.write.parquet(f"{path}-report")
    return log_table.read_log(spark, path).select(*log_table.MESSAGE_COLUMNS)


def ingest_receipts(spark: SparkSession, tables_dir: str, topic: str = "trades", partitions: int = 8) -> DataFrame:
    """Every landed frame ingested; for each trade where its message lies, or why it was refused."""
    path = new_output_dir(spark, "receipt-log")
    accepted, refused = judge_and_store(spark, read_frames(spark, tables_dir), "receipts-judged")
    encoded = avro.with_encoded(accepted.drop("received_at"))
    messages = encoded.select("frame_id", "pos", F.lit(None).cast("binary").alias("key"), "value", F.lit(topic).alias("topic"))
    placed = log_ops.assign_offsets(messages, None, partitions).withColumn("timestamp", F.current_timestamp())
    placed.write.parquet(path)
    written = spark.read.schema(placed.schema).parquet(path)
    receipts = written.select(
        "frame_id", "pos", F.lit("delivered").alias("status"), F.lit(None).cast("string").alias("reason"), "topic", "partition", "offset"
    ).unionByName(
        refused.select("frame_id", "pos", F.lit("rejected").alias("status"), F.col("reject_reason").alias("reason")),
        allowMissingColumns=True,
    )
    receipts.groupBy("topic", "partition", "status").count().write.parquet(f"{path}-report")
    return receipts


def frame_ingest_keyed(spark: SparkSession, tables_dir: str, topic: str = "trades", partitions: int = 8) -> DataFrame:
    """Frame ingest onto a log keyed by symbol; each symbol's trades in frame order in one partition."""
    from tickbars.sources import log_table

    path = new_output_dir(spark, "ingest-log-keyed")
    report, _ = ingest(spark, read_frames(spark, tables_dir), path, topic, partitions, keyed=True)
    report.write.parquet(f"{path}-report")
    return log_table.read_log(spark, path).select(*log_table.MESSAGE_COLUMNS)


def frame_candle_order() -> list:
    """Trade order inside a candle for frame-fed trades: frame id (missing last), position, price."""
    return [
        F.col("frame_id").isNull().alias("no_id"),
        F.col("frame_id").alias("frame_id"),
        F.col("pos").alias("pos"),
        F.col("price").alias("price"),
    ]


def frames_to_candles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed frames to accepted trades (rejects quarantined) to one-minute candles."""
    from tickbars.operators import candles

    accepted, _ = judge_and_store(spark, read_frames(spark, tables_dir), "frames-judged")
    valid = candles.valid_trades(accepted)
    return candles.ohlcv(valid, order_columns=frame_candle_order())


# Reference SQL (DuckDB, tables registered as views under their names).
# A frame is well formed when its text is a JSON object.
_FRAMES_SQL = """
(SELECT *, coalesce(try(json_valid(value) AND json_type(value) = 'OBJECT'), false) AS ok
 FROM feed_frames)
"""

FRAME_SOURCE_SQL = "SELECT frame_id, received_at, value FROM feed_frames"

FRAME_PARSE_SQL = f"""
SELECT frame_id, received_at,
       CASE WHEN ok THEN value ->> '$.type' END AS type,
       CASE WHEN ok AND json_type(value, '$.data') = 'ARRAY'
            THEN json_array_length(value, '$.data') END::INTEGER AS data_length,
       NOT ok AS malformed
FROM {_FRAMES_SQL}
"""

TRADE_FRAMES_SQL = f"""
SELECT frame_id, received_at, value FROM {_FRAMES_SQL} f
WHERE ok AND json_type(value, '$.type') = 'VARCHAR' AND value ->> '$.type' = 'trade'
"""

MALFORMED_FRAMES_SQL = f"SELECT frame_id, received_at, value FROM {_FRAMES_SQL} f WHERE NOT ok"

TRADE_UNNEST_SQL = f"""
SELECT frame_id, received_at, pos::INTEGER AS pos, json_extract(value, '$.data[' || pos || ']')::VARCHAR AS item
FROM ({TRADE_FRAMES_SQL}) t,
     LATERAL (SELECT unnest(range(CASE WHEN json_type(t.value, '$.data') = 'ARRAY'
                                       THEN json_array_length(t.value, '$.data')::BIGINT ELSE 0 END)) AS pos)
"""

# JSON kind of one field of a trade element, in the vocabulary of the checks below.
_KIND = """CASE
  WHEN json_type(item, '$.{k}') IS NULL THEN 'absent'
  WHEN json_type(item, '$.{k}') = 'NULL' THEN 'null'
  WHEN json_type(item, '$.{k}') = 'VARCHAR' THEN 'string'
  WHEN json_type(item, '$.{k}') IN ('BIGINT', 'UBIGINT') AND try_cast(item ->> '$.{k}' AS BIGINT) IS NOT NULL THEN 'integer'
  WHEN json_type(item, '$.{k}') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') THEN 'number'
  WHEN json_type(item, '$.{k}') = 'ARRAY'
       AND len(list_filter(json_extract(item, '$.{k}[*]')::JSON[], lambda x: json_type(x) <> 'VARCHAR')) = 0 THEN 'strings'
  ELSE 'other' END"""

_ITEMS_SQL = f"""
(SELECT frame_id, received_at, pos, item,
        {_KIND.format(k='s')} AS ks, {_KIND.format(k='p')} AS kp, {_KIND.format(k='v')} AS kv,
        {_KIND.format(k='t')} AS kt, {_KIND.format(k='c')} AS kc
 FROM (SELECT frame_id, received_at, pos, json_extract(value, '$.data[' || pos || ']') AS item
       FROM ({TRADE_FRAMES_SQL}) t,
            LATERAL (SELECT unnest(range(CASE WHEN json_type(t.value, '$.data') = 'ARRAY'
                                              THEN json_array_length(t.value, '$.data')::BIGINT ELSE 0 END)) AS pos)))
"""

TRADE_NORMALIZE_SQL = f"""
SELECT frame_id, pos::INTEGER AS pos,
       CASE WHEN kc = 'strings' THEN json_extract_string(item, '$.c[*]') END AS trade_conditions,
       CASE WHEN ks = 'string' THEN item ->> '$.s' END AS symbol,
       CASE WHEN kp IN ('integer', 'number') THEN (item ->> '$.p')::DOUBLE END AS price,
       CASE WHEN kv IN ('integer', 'number') THEN (item ->> '$.v')::DOUBLE END AS volume,
       CASE WHEN kt = 'integer' THEN (item ->> '$.t')::BIGINT END AS "timestamp"
FROM {_ITEMS_SQL}
"""

_REASON = """CASE
  WHEN ks <> 'string' THEN CASE WHEN ks IN ('absent', 'null') THEN 'missing_symbol' ELSE 'bad_symbol' END
  WHEN kp NOT IN ('integer', 'number') THEN CASE WHEN kp IN ('absent', 'null') THEN 'missing_price' ELSE 'bad_price' END
  WHEN kv NOT IN ('integer', 'number') THEN CASE WHEN kv IN ('absent', 'null') THEN 'missing_volume' ELSE 'bad_volume' END
  WHEN kt <> 'integer' THEN CASE WHEN kt IN ('absent', 'null') THEN 'missing_timestamp' ELSE 'bad_timestamp' END
  WHEN kc NOT IN ('absent', 'null', 'strings') THEN 'bad_trade_conditions'
END"""

_JUDGED_SQL = f"""
(SELECT frame_id, received_at, pos::INTEGER AS pos, {_REASON} AS reject_reason FROM {_ITEMS_SQL}
 UNION ALL
 SELECT frame_id, received_at, NULL::INTEGER, 'malformed_frame' FROM {_FRAMES_SQL} f WHERE NOT ok)
"""

SCHEMA_ENFORCE_SQL = f"SELECT frame_id, pos, reject_reason IS NULL AS accepted, reject_reason FROM {_JUDGED_SQL} j"

REJECT_SUMMARY_SQL = f"""
SELECT reject_reason, count(*) AS rejects, min(received_at) AS first_seen, max(received_at) AS last_seen
FROM {_JUDGED_SQL} j WHERE reject_reason IS NOT NULL GROUP BY reject_reason
"""

FRAME_TYPE_COUNTS_SQL = f"""
SELECT CASE WHEN ok THEN value ->> '$.type' ELSE '<malformed>' END AS type,
       count(*) AS frames,
       sum(CASE WHEN ok AND json_type(value, '$.data') = 'ARRAY' THEN json_array_length(value, '$.data') ELSE 0 END)::BIGINT AS elements
FROM {_FRAMES_SQL} f GROUP BY 1
"""

FRAME_TRADE_COUNTS_SQL = f"""
WITH f AS (
  SELECT *, make_timestamp(((epoch_us(received_at) // 1000) - ((epoch_us(received_at) // 1000) % 60000)) * 1000) AS minute,
         coalesce(try(ok AND json_type(value, '$.type') = 'VARCHAR' AND value ->> '$.type' = 'trade'), false) AS is_trade
  FROM {_FRAMES_SQL} x),
acc AS (SELECT make_timestamp(((epoch_us(received_at) // 1000) - ((epoch_us(received_at) // 1000) % 60000)) * 1000) AS minute,
               count(*) AS n
        FROM {_JUDGED_SQL} j WHERE pos IS NOT NULL AND reject_reason IS NULL GROUP BY 1),
per AS (
  SELECT minute, count(*) AS frames, count(*) FILTER (WHERE is_trade) AS trade_frames,
         sum(CASE WHEN is_trade THEN coalesce(try(CASE WHEN json_type(value, '$.data') = 'ARRAY' THEN json_array_length(value, '$.data') END), 0) ELSE 0 END)::BIGINT AS trades,
         count(*) FILTER (WHERE NOT ok) AS malformed
  FROM f GROUP BY minute)
SELECT per.minute, frames, trade_frames, trades, coalesce(acc.n, 0)::BIGINT AS accepted, malformed
FROM per LEFT JOIN acc USING (minute)
"""

_SUBSCRIBED = """EXISTS (SELECT 1 FROM subscriptions s WHERE s.symbol = t.symbol
  AND t."timestamp" * 1000 >= epoch_us(s.added_at)
  AND (s.removed_at IS NULL OR t."timestamp" * 1000 < epoch_us(s.removed_at)))"""

SYMBOL_SUBSCRIPTION_SQL = f"SELECT t.* FROM trade_records t WHERE {_SUBSCRIBED}"

UNSUBSCRIBED_TRADES_SQL = f"""
SELECT symbol, count(*) AS trades, min("timestamp") AS first_ts, max("timestamp") AS last_ts
FROM trade_records t WHERE NOT {_SUBSCRIBED} GROUP BY symbol
"""

DUPLICATE_FRAMES_SQL = """
SELECT frame_id, count(*) AS copies, min(received_at) AS first_received, max(received_at) AS last_received
FROM feed_frames WHERE frame_id IS NOT NULL GROUP BY frame_id, value HAVING count(*) >= 2
"""

_ACCEPTED_SQL = f"""
(SELECT frame_id, pos,
        CASE WHEN ks = 'string' THEN item ->> '$.s' END AS symbol,
        CASE WHEN kp IN ('integer', 'number') THEN (item ->> '$.p')::DOUBLE END AS price,
        CASE WHEN kv IN ('integer', 'number') THEN (item ->> '$.v')::DOUBLE END AS volume,
        CASE WHEN kt = 'integer' THEN (item ->> '$.t')::BIGINT END AS "timestamp"
 FROM {_ITEMS_SQL} i WHERE {_REASON} IS NULL)
"""

FRAMES_TO_CANDLES_SQL = f"""
SELECT symbol,
       make_timestamp(("timestamp" - ("timestamp" % 60000 + 60000) % 60000) * 1000) AS window_start,
       make_timestamp(("timestamp" - ("timestamp" % 60000 + 60000) % 60000 + 60000) * 1000) AS window_end,
       first(price ORDER BY "timestamp", frame_id IS NULL, frame_id, pos, price) AS "open",
       max(price) AS high, min(price) AS low,
       last(price ORDER BY "timestamp", frame_id IS NULL, frame_id, pos, price) AS "close",
       sum(volume) AS volume
FROM {_ACCEPTED_SQL} a WHERE price > 0 AND volume > 0
GROUP BY 1, 2, 3
"""
