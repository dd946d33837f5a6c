import math
import os
import random

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from table_checks import assert_same_rows, duck, duck_rows, spark_rows
from tickbars.functions import avro
from tickbars.operators import log as log_ops
from tickbars.plans import log_jobs, trade_jobs

SQL_CASES = [
    ("log_scan", log_jobs.log_scan, log_jobs.LOG_SCAN_SQL),
    ("log_archive", log_jobs.log_archive, log_jobs.LOG_ARCHIVE_SQL),
    ("log_offset_gaps", log_jobs.log_offset_gaps, log_jobs.LOG_OFFSET_GAPS_SQL),
    ("log_duplicate_payloads", log_jobs.log_duplicate_payloads, log_jobs.LOG_DUPLICATE_PAYLOADS_SQL),
    ("delivery_audit", log_jobs.delivery_audit, log_jobs.DELIVERY_AUDIT_SQL),
    ("delivery_reconcile", log_jobs.delivery_reconcile, log_jobs.DELIVERY_RECONCILE_SQL),
    ("delivery_failures", log_jobs.delivery_failures, log_jobs.DELIVERY_FAILURES_SQL),
    ("duplicate_trades", trade_jobs.duplicate_trades, trade_jobs.DUPLICATE_TRADES_SQL),
    ("condition_code_counts", trade_jobs.condition_code_counts, trade_jobs.CONDITION_CODE_COUNTS_SQL),
    ("symbol_activity", trade_jobs.symbol_activity, trade_jobs.SYMBOL_ACTIVITY_SQL),
    ("top_symbols_by_volume", trade_jobs.top_symbols_by_volume, trade_jobs.TOP_SYMBOLS_SQL),
    ("trade_time_histogram", trade_jobs.trade_time_histogram, trade_jobs.TRADE_TIME_HISTOGRAM_SQL),
]


@pytest.mark.parametrize("name,job,sql", SQL_CASES, ids=[c[0] for c in SQL_CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_reference_sql(spark, small_dir, odd_dir, name, job, sql, which):
    tables = small_dir if which == "small" else odd_dir
    assert_same_rows(spark_rows(job(spark, tables)), duck_rows(duck(tables), sql))


def test_encoding_of_the_documented_example(spark):
    df = spark.createDataFrame([(None, "AAA", 100.5, 2.0, 1704067200000)], avro.TRADE_FIELDS)
    (row,) = df.select(avro.encode_trade().alias("v")).collect()
    assert bytes(row.v).hex() == "00064141410000000000205940000000000000004080d08fa59863"


def test_encode_then_decode_is_exact(spark):
    nan, inf = float("nan"), float("inf")
    # Made-up trades covering nulls, empty lists, non-ASCII text and extreme values.
    rows = [
        (None, "AAA", 1.5, 2.0, 0),
        ([], "é漢", -0.0, -1.0, -1),
        (["1", "", "ü"], " x ", nan, inf, 2**62),
        (["7"] * 40, "B", 5e-324, 1e308, -(2**63)),
    ]
    df = spark.createDataFrame(rows, avro.TRADE_FIELDS)
    encoded = df.select(avro.encode_trade().alias("value"))
    back = avro.with_decoded(encoded, "value", "d").collect()
    for (conds, sym, price, vol, ts), r in zip(rows, back):
        d = r.d
        assert d.error is None
        assert d.trade_conditions == conds and d.symbol == sym and d.timestamp == ts
        assert (math.isnan(d.price) and math.isnan(price)) or math.copysign(1, d.price) * d.price == math.copysign(1, price) * price
        assert d.volume == vol


def test_decoder_rejects_bad_bytes_and_accepts_negative_block_counts():
    good = bytes.fromhex("00064141410000000000205940000000000000004080d08fa59863")
    assert avro.decode_datum(good)[1] == "AAA"
    for bad in [good[:-1], good + b"\x00", b"", b"\x04" + good[1:]]:
        with pytest.raises(Exception):
            avro.decode_datum(bad)
    # Union branch 1, one block of count -1 (zig-zag 0x01) with byte size 2 (0x04), item "a", end.
    neg = bytes([0x02, 0x01, 0x04, 0x02, ord("a"), 0x00]) + good[1:]
    assert avro.decode_datum(neg)[0] == ["a"]


def test_failfast_decode_fails_and_permissive_keeps_the_rest(spark, small_dir):
    log = log_jobs._log(spark, small_dir)
    with pytest.raises(Exception, match="undecodable"):
        log_jobs.avro_decode(spark, small_dir).collect()
    trades = log_jobs.avro_decode_permissive(spark, small_dir).collect()
    rows = log.where("topic = 'trades' AND value IS NOT NULL").collect()
    expected = 0
    for r in rows:
        try:
            avro.decode_datum(bytes(r.value))
            expected += 1
        except Exception:
            pass
    assert len(trades) == expected and all(t.symbol is not None for t in trades)


@pytest.fixture(scope="module")
def decoded_con(spark, small_dir):
    """DuckDB with a ``decoded`` view: the log's trades decoded by the plain-Python decoder."""
    con = duck(small_dir)
    rows = log_jobs._log(spark, small_dir).where("topic = 'trades' AND value IS NOT NULL").select(
        "partition", "offset", F.unix_micros("timestamp").alias("log_us"), "value"
    ).collect()
    out = []
    for r in rows:
        try:
            c, s, p, v, t = avro.decode_datum(bytes(r.value))
        except Exception:
            continue
        out.append((r.partition, r.offset, r.log_us // 1000, s, p, v, t))
    names = ["partition", "offset", "log_ms", "symbol", "price", "volume", "timestamp"]
    # Built as Arrow from Python values so NaN prices stay NaN (pandas would make them null).
    table = pa.table({n: pa.array([r[i] for r in out]) for i, n in enumerate(names)})
    con.register("decoded", table)
    return con


def test_late_and_future_reports_match_brute_force(spark, small_dir, decoded_con):
    late = duck_rows(decoded_con, """
        SELECT symbol, count(*), count(*) FILTER (WHERE log_ms - "timestamp" > 60000), max(log_ms - "timestamp")
        FROM decoded GROUP BY symbol""")
    assert_same_rows(spark_rows(log_jobs.late_trade_report(spark, small_dir)), late)
    future = duck_rows(decoded_con, """
        SELECT "partition", "offset", symbol, price > 0 AND volume > 0, "timestamp" - log_ms
        FROM decoded WHERE "timestamp" - log_ms > 60000""")
    assert_same_rows(spark_rows(log_jobs.future_trade_report(spark, small_dir)), future)


def test_disorder_matches_brute_force(spark, small_dir, decoded_con):
    want = duck_rows(decoded_con, """
        WITH s AS (SELECT "partition", "timestamp",
                          max("timestamp") OVER (PARTITION BY "partition" ORDER BY "offset"
                                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pm FROM decoded)
        SELECT "partition", count(*), count(*) FILTER (WHERE "timestamp" < pm),
               coalesce(max(pm - "timestamp") FILTER (WHERE "timestamp" < pm), 0) FROM s GROUP BY 1""")
    assert_same_rows(spark_rows(log_jobs.log_disorder(spark, small_dir)), want)
    # Tiny blocks force the cross-block path of the blocked running maximum.
    trades = log_ops.decoded_trades(log_jobs._log(spark, small_dir))
    assert_same_rows(spark_rows(log_ops.disorder(trades, block=7)), want)


def test_backfill_matches_candles_over_decoded_trades(spark, small_dir, decoded_con):
    want = duck_rows(decoded_con, """
        SELECT symbol,
               make_timestamp(("timestamp" - ("timestamp" % 60000 + 60000) % 60000) * 1000),
               make_timestamp(("timestamp" - ("timestamp" % 60000 + 60000) % 60000 + 60000) * 1000),
               first(price ORDER BY "timestamp", "partition", "offset"), max(price), min(price),
               last(price ORDER BY "timestamp", "partition", "offset"), sum(volume)
        FROM decoded WHERE price > 0 AND volume > 0 GROUP BY 1, 2, 3""")
    for job in (log_jobs.candle_backfill, log_jobs.candle_backfill_rerun, log_jobs.candle_table_upsert):
        assert_same_rows(spark_rows(job(spark, small_dir)), want)


def test_lag_quantiles_within_rank_error(spark, small_dir, decoded_con):
    got = {r.partition: r for r in log_jobs.approx_log_lag_quantiles(spark, small_dir).collect()}
    lags = decoded_con.execute('SELECT "partition", log_ms - "timestamp" FROM decoded').fetchall()
    by_part = {}
    for p, lag in lags:
        by_part.setdefault(p, []).append(lag)
    for p, values in by_part.items():
        values.sort()
        n = len(values)
        r = got[p]
        assert r.trades == n and r.max_lag_ms == values[-1]
        for q, v in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99), (0.999, r.p999)]:
            target = max(1, math.ceil(q * n))
            lo = values.index(v) + 1
            hi = n - values[::-1].index(v)
            assert lo - 0.0005 * n - 1 <= target <= hi + 0.0005 * n + 1


def test_roundtrip_counts(spark, small_dir):
    rows = {(r.topic, r.status): r.rows for r in log_jobs.avro_roundtrip_check(spark, small_dir).collect()}
    log = log_jobs._log(spark, small_dir)
    assert sum(rows.values()) == log.count()
    assert rows.get(("trades", "null"), 0) == log.where("topic = 'trades' AND value IS NULL").count()
    assert rows.get(("trades", "differs"), 0) == 0


@pytest.mark.parametrize("keyed", [False, True])
def test_published_log_has_unique_growing_offsets(spark, small_dir, keyed):
    job = log_jobs.log_publish_keyed if keyed else log_jobs.log_publish
    published = job(spark, small_dir)
    encoded = log_jobs.avro_encode(spark, small_dir)
    assert_same_rows(spark_rows(published.select("value")), spark_rows(encoded.select("value")))
    keys = published.groupBy("topic", "partition", "offset").count().where("count > 1").count()
    assert keys == 0
    if keyed:
        parts = published.groupBy("key").agg(F.countDistinct("partition").alias("n")).where("n > 1").count()
        assert parts == 0
        # Within a partition a smaller seq has a smaller offset.
        # Repeated prints share a payload, so only payloads seen once identify their seq.
        single = encoded.groupBy("value").agg(F.min("seq").alias("seq"), F.count(F.lit(1)).alias("n")).where("n = 1")
        joined = published.join(single, "value").select("partition", "offset", "seq").collect()
        by_part = {}
        for r in joined:
            by_part.setdefault(r.partition, []).append((r.offset, r.seq))
        for pairs in by_part.values():
            pairs.sort()
            seqs = [s for _, s in pairs]
            assert seqs == sorted(seqs)


def test_archive_rerun_is_idempotent(spark, small_dir, tmp_path):
    path = str(tmp_path / "archive")
    log = log_jobs._log(spark, small_dir)
    log_jobs.archive(log, path)
    once = spark_rows(log_jobs.read_archive(spark, path))
    log_jobs.archive(log, path)
    assert_same_rows(spark_rows(log_jobs.read_archive(spark, path)), once)


def test_offset_gaps_with_made_up_offsets(spark):
    rows = [("t", 0, o) for o in [5, 6, 7, 10, 12, 13, 20]] + [("t", 1, 3)]
    log = spark.createDataFrame(rows, "topic string, partition int, offset long")
    got = {r.partition: r for r in log_ops.offset_gaps(log).collect()}
    assert (got[0].rows, got[0].missing, got[0].gaps) == (7, 9, 3)
    assert (got[1].missing, got[1].gaps) == (0, 0)
