"""Replay, neighbours, correlations, the trade history, and following a stored log, against SQL and plain Python."""

import math
import os
from datetime import date, datetime, timezone

import numpy as np
import pytest
from pyspark.sql import functions as F
from table_checks import assert_same_rows, duck, duck_rows, spark_rows

from tickbars.functions import avro
from tickbars.operators import candle_table, replay, trade_history, wire
from tickbars.plans import feed_jobs, log_jobs
from tickbars.schemas import LOG_RECORD, TRADE_RECORD
from tickbars.sources import log_segments
from tickbars.streaming import live

START = int(datetime(2026, 3, 2, tzinfo=timezone.utc).timestamp() * 1000)


@pytest.mark.parametrize(
    "job,sql",
    [
        (feed_jobs.duplicate_frames, feed_jobs.DUPLICATE_FRAMES_SQL),
        (feed_jobs.frames_to_candles, feed_jobs.FRAMES_TO_CANDLES_SQL),
    ],
)
@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_jobs_match_reference_sql(spark, request, job, sql, tables):
    folder = request.getfixturevalue(tables)
    want = duck_rows(duck(folder), sql)
    assert_same_rows(spark_rows(job(spark, folder)), want)


def _records(spark, rows):
    """Made-up trades (symbol, ms after the start, price)."""
    return spark.createDataFrame([(i, None, s, float(p), 1.0, START + t) for i, (s, t, p) in enumerate(rows)], TRADE_RECORD)


def test_replay_is_stored_in_order_over_many_files(spark, tmp_path):
    made = np.random.default_rng(3)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = _records(spark, [("A", int(made.integers(0, 900)), 1) for _ in range(3000)]).repartition(7)
    path = str(tmp_path / "replay")
    try:
        replay.store(rows, path)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    found = replay.read(spark, path).orderBy("position").collect()
    assert [r["position"] for r in found] == list(range(3000))
    keys = [(r["timestamp"], r["seq"]) for r in found]
    files = {r["seq"]: r["file"] for r in spark.read.parquet(path).select("seq", F.input_file_name().alias("file")).collect()}
    assert keys == sorted(keys) and [files[seq] for _, seq in keys] == sorted(files.values()) and len(set(files.values())) > 1
    assert [r["wait_ms"] for r in found] == [0, *np.diff([k[0] for k in keys])]
    replay.store(rows.limit(0), f"{path}-empty")
    assert replay.read(spark, f"{path}-empty").isEmpty()


def _messages(spark, trades, partition=0, first=0):
    """Made-up trades (symbol, ms after the start, price) as log rows, appended when they happen."""
    rows = [(None, s, float(p), 1.0, START + t, partition, first + i) for i, (s, t, p) in enumerate(trades)]
    schema = "trade_conditions array<string>, symbol string, price double, volume double, timestamp long, partition int, offset long"
    encoded = avro.with_encoded(spark.createDataFrame(rows, schema))
    time = F.timestamp_millis("timestamp").alias("timestamp")
    return encoded.select(F.lit(None).cast("binary").alias("key"), "value", F.lit("trades").alias("topic"), "partition", "offset", time)


def test_history_reads_only_touched_days_and_loads_repeat(spark, tmp_path):
    day = 86_400_000
    history, table = str(tmp_path / "history"), str(tmp_path / "candles")
    log_jobs.backfill(spark, _messages(spark, [("A", 0, 1), ("A", day, 5), ("B", day, 6)]), table, history)
    new = _messages(spark, [("A", day + 1, 7), ("A", day + 2, 8)], first=3)
    broken = new.limit(1).withColumn("value", F.lit(b"\x02").cast("binary")).withColumn("offset", F.lit(9).cast("long"))
    # The first day's files are gone: neither the merge nor the rerun may want them.
    gone = {}
    for root, folder in ((f"{history}/aside=false", "day=2026-03-02"), (table, "day=2026-03-02")):
        gone[f"{root}/{folder}"] = str(tmp_path / f"gone-{len(gone)}")
        os.rename(f"{root}/{folder}", gone[f"{root}/{folder}"])
    for _ in range(2):
        log_jobs.upsert_new_rows(spark, new.unionByName(broken), table, history, "second")
    log_jobs.rerun_days(spark, history, table, [date(2026, 3, 3)])
    for there, away in gone.items():
        os.rename(away, there)
    found = {(r["symbol"], r["open"], r["close"], r["volume"]) for r in candle_table.read_candles(spark, table).collect()}
    assert found == {("A", 1.0, 1.0, 1.0), ("A", 5.0, 8.0, 3.0), ("B", 6.0, 6.0, 1.0)}
    assert trade_history.trades(spark, history).count() == 5
    assert [r["offset"] for r in trade_history.set_aside(spark, history).collect()] == [9]


def test_history_holds_every_decodable_message_of_both_logs(spark, small_dir):
    rows = log_jobs.trade_history_load(spark, small_dir)
    found = sorted((r["source"], r["partition"], r["offset"]) for r in rows.collect())
    want = []
    for name in ("trade_log", "relay_log"):
        log = spark.read.parquet(f"{small_dir}/{name}.parquet").where("topic = 'trades'")
        want += [(name, r["partition"], r["offset"]) for r in wire.decode_log(log, wire.PERMISSIVE).collect()]
    assert found == sorted(want) and len(set(found)) == len(found)


def test_followed_log_resumes_by_offset_and_opens_new_files_only(spark, tmp_path):
    log, out = str(tmp_path / "log"), str(tmp_path / "out")

    def drain():
        writer = log_segments.follow(spark, log).writeStream.format("parquet").option("path", out)
        live.finish(writer.option("checkpointLocation", str(tmp_path / "checkpoint")).trigger(availableNow=True).start())
        return sorted((r["partition"], r["offset"]) for r in spark.read.schema(LOG_RECORD).parquet(out).collect())

    log_segments.append(_messages(spark, [("A", i, 1) for i in range(5)], first=3), log)
    assert drain() == [(0, n) for n in range(3, 8)]
    # An append that died before its end is replaced by the next one, and old files are not needed.
    log_segments.append(_messages(spark, [("A", 9, 1)], first=8), log)
    last = sorted(os.listdir(f"{log}/next"))[-1]
    os.rename(f"{log}/next/{last}/_SUCCESS", str(tmp_path / "gone"))
    assert drain() == [(0, n) for n in range(3, 8)]
    more = _messages(spark, [("A", 9, 1), ("A", 10, 1)], first=8).unionByName(_messages(spark, [("B", 9, 1)], 4, 70))
    log_segments.append(more.unionByName(more.withColumn("topic", F.lit("other"))), log)
    os.rename(f"{log}/rows/{sorted(os.listdir(f'{log}/rows'))[0]}", str(tmp_path / "old"))
    assert drain() == [*((0, n) for n in range(3, 10)), (4, 70)]
    assert drain() == [*((0, n) for n in range(3, 10)), (4, 70)]


def _alerts(trades, share):
    """(partition, offset, reference, direction) of rows (log time, partition, offset, symbol, ms, price), in plain Python."""
    reference, newest, out = {}, {}, []
    for _, part, offset, symbol, time, price in sorted(trades):
        if time < newest.get(symbol, time):
            continue
        newest[symbol] = time
        compared = reference.setdefault(symbol, price)
        if price >= compared * (1 + share) or price <= compared * (1 - share):
            out.append((part, offset, compared, "up" if price > compared else "down"))
            reference[symbol] = price
    return sorted(out)
