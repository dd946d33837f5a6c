"""Jobs against reference SQL, brute force and made-up odd rows."""

import math
import os
from bisect import bisect_left, bisect_right
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from table_checks import duck

from tickbars.functions import avro
from tickbars.operators import candles
from tickbars.operators import log as log_ops
from tickbars.plans import feed_jobs, log_jobs, trade_jobs
from tickbars.schemas import FRAME, LOG_RECORD


def _close(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return a == b or math.isnan(a) and math.isnan(b) or math.isclose(a, b, rel_tol=1e-9)
    return a == b


def test_counted_messages_match_reference_sql(spark, small_dir):
    want = set(duck(small_dir).execute(log_jobs.COUNTED_MESSAGES_SQL).fetchall())
    log = spark.read.parquet(f"{small_dir}/trade_log.parquet").where("value is not null and topic = 'trades'")
    reports = spark.read.parquet(f"{small_dir}/delivery_reports.parquet")
    found = log_ops.counted_messages(log, reports).select("partition", "offset", "counted").collect()
    assert {tuple(r) for r in found} == want
    fewer = log_jobs.retry_free_candles(spark, small_dir)
    assert fewer.count() == log_jobs.candle_backfill(spark, small_dir).count()


def test_rekeyed_topic_keeps_each_symbol_in_order(spark, small_dir):
    moved = log_jobs.topic_rekey(spark, small_dir, partitions=3)
    old = spark.read.parquet(f"{small_dir}/relay_log.parquet").where("topic = 'trades'")
    old = old.select(F.col("partition").alias("old_partition"), F.col("offset").alias("old_offset"), "timestamp", F.col("value").alias("was"))
    rows = moved.join(old, ["old_partition", "old_offset"]).collect()
    assert len(rows) == moved.count() > 0 and all(r["value"] == r["was"] for r in rows)
    assert len({(r["partition"], r["offset"]) for r in rows}) == len(rows)
    by_key = {}
    for r in sorted(rows, key=lambda r: r["offset"]):
        by_key.setdefault(bytes(r["key"]), []).append(r)
    for group in by_key.values():
        assert len({r["partition"] for r in group}) == 1
        places = [(r["timestamp"], r["old_partition"], r["old_offset"]) for r in group]
        assert places == sorted(places)


def test_broken_candles_are_reported(spark):
    flat = ("C", 0, 1.0, 1.0, 1.0, 1.0, 1.0)
    rows = [("A", 0, 5.0, 4.0, 1.0, 2.0, 1.0), ("B", 0, 2.0, 3.0, 2.5, 2.0, 0.0), flat, flat]
    made = spark.createDataFrame(rows, "symbol string, s long, open double, high double, low double, close double, volume double")
    made = made.withColumn("window_start", F.timestamp_seconds("s")).withColumn("window_end", F.timestamp_seconds(F.col("s") + 60))
    found = {(r["symbol"], r["law"]) for r in candles.broken_laws(made).collect()}
    laws = {"A": ["open_above_high"], "B": ["low_above_open", "low_above_close", "volume_not_positive"], "C": ["duplicate_key"]}
    assert found == {(symbol, law) for symbol, broken in laws.items() for law in broken}


def test_archive_keeps_topics_that_look_like_numbers(spark, tmp_path):
    at = F.timestamp_seconds(F.lit(1_772_400_000))
    log = spark.range(3).select(
        F.lit(None).cast("binary").alias("key"), F.lit(b"x").alias("value"), F.lit("007").alias("topic"),
        F.lit(0).alias("partition"), F.col("id").alias("offset"), at.alias("timestamp"),
    )
    log_jobs.archive(log, str(tmp_path / "archive"))
    assert {r["topic"] for r in log_jobs.read_archive(spark, str(tmp_path / "archive")).collect()} == {"007"}


def test_delivered_reports_without_an_offset_are_missing_from_the_log(spark):
    reports = spark.createDataFrame([(1, "t", None, None, None)], "msg_id long, topic string, partition int, offset long, error string")
    found = log_ops.delivery_reconcile(reports, spark.createDataFrame([], LOG_RECORD)).collect()
    assert [(r["msg_id"], r["status"]) for r in found] == [(1, "missing_from_log")]


def _ranks_fit(values, answers, quantiles, error):
    """Each answer is one of ``values`` and its ranks touch the wanted rank within ``error``."""
    values = sorted(values)
    for q, answer in zip(quantiles, answers):
        wanted, slack = max(1, math.ceil(q * len(values))), error * len(values)
        assert answer in values
        assert bisect_left(values, answer) + 1 <= wanted + slack and bisect_right(values, answer) >= wanted - slack


def test_sketches_keep_their_error_bounds(spark, small_dir):
    con = duck(small_dir)
    day = "make_date(1970, 1, 1) + CAST(floor(timestamp / 86400000.0) AS INT)"
    valid = "price > 0 AND volume > 0"
    prices = con.execute(f"SELECT symbol, {day}, list(price) FROM trade_records WHERE {valid} GROUP BY ALL").fetchall()
    prices = {(s, getattr(d, "date", lambda d=d: d)()): v for s, d, v in prices}
    for r in trade_jobs.approx_price_quantiles(spark, small_dir).collect():
        finite = [v for v in prices[r["symbol"], r["day"]] if math.isfinite(v)]
        assert r["trades"] == len(finite)
        _ranks_fit(finite, r[3:], [0.01, 0.25, 0.5, 0.75, 0.99], 0.01)
    for r in trade_jobs.approx_distinct_price_levels(spark, small_dir).collect():
        levels = len({str(v) for v in prices[r["symbol"], r["day"]]})
        assert abs(r["levels"] - levels) <= 0.05 * levels
    sizes = dict(con.execute(f"SELECT symbol, list(volume) FROM trade_records WHERE {valid} GROUP BY 1").fetchall())
    for r in trade_jobs.approx_trade_size_quantiles(spark, small_dir).collect():
        _ranks_fit([v for v in sizes[r["symbol"]] if math.isfinite(v)], [r["q50"], r["q90"], r["q99"]], [0.5, 0.9, 0.99], 0.005)
    counts = dict(con.execute("SELECT symbol, count(*) FROM trade_records GROUP BY 1").fetchall())
    heavy = {s: n for s, n in counts.items() if n >= 0.05 * sum(counts.values())}
    assert {r["symbol"]: r["est_trades"] for r in trade_jobs.approx_heavy_symbols(spark, small_dir).collect()} == heavy


@pytest.mark.parametrize("second", ["frame_id long, received_at timestamp, body string", "frame_id string, received_at timestamp, value string"])
def test_frame_files_must_agree(spark, tmp_path, second):
    path = os.path.join(tmp_path, "feed_frames.parquet")
    spark.createDataFrame([(1, datetime(2026, 3, 2), "{}")], FRAME).coalesce(1).write.parquet(path)
    assert feed_jobs.frame_source(spark, str(tmp_path)).count() == 1
    row = ("2" if second.startswith("frame_id string") else 2, datetime(2026, 3, 2), "{}")
    spark.createDataFrame([row], second).coalesce(1).write.mode("append").parquet(path)
    with pytest.raises(ValueError):
        feed_jobs.frame_source(spark, str(tmp_path))


def test_ingest_to_a_topic_sends_each_symbols_trades_in_order(spark, monkeypatch):
    sent = {}

    def send(messages, bootstrap, topic, client_id=None):
        rows = messages.withColumn("task", F.spark_partition_id()).collect()
        sent.update(rows=rows, to=(bootstrap, topic, client_id))

    monkeypatch.setattr(log_jobs.log_table, "write_kafka", send)
    # Made-up frames, two trades each; the last one is no JSON.
    text = '{"type":"trade","data":[{"s":"A","p":%d,"v":1,"t":1},{"s":"B","p":%d,"v":1,"t":1}]}'
    rows = [(i, datetime(2026, 3, 2), text % (i, i)) for i in range(1, 30)] + [(99, datetime(2026, 3, 2), "{")]
    frames = spark.createDataFrame(rows, FRAME).repartition(5)
    refused = feed_jobs.ingest_to_kafka(spark, frames, "broker:9092", keyed=True, client_id="bars")
    assert refused.count() == 1 and sent["to"] == ("broker:9092", "trades", "bars")
    for symbol in (b"A", b"B"):
        mine = [r for r in sent["rows"] if bytes(r["key"]) == symbol]
        assert len({r["task"] for r in mine}) == 1
        assert [avro.decode_datum(bytes(r["value"]))[2] for r in mine] == list(range(1, 30))
