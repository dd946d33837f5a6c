"""Streams on small made-up files: every batch is recorded, offsets are sound, streams stop on request."""

import os
import time
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from tickbars.functions import avro
from tickbars.plans import stream_jobs
from tickbars.schemas import FRAME, LOG_RECORD
from tickbars.sources.frames import stream_parquet
from tickbars.streaming import frames as frame_streams
from tickbars.streaming import live, update_log

START = datetime(2026, 3, 2, tzinfo=timezone.utc)


def _land_trades(spark, folder, trades, part):
    """Made-up trades (symbol, price, ms) as one log file."""
    rows = [(None, s, p, 1.0, t, i) for i, (s, p, t) in enumerate(trades)]
    schema = "trade_conditions array<string>, symbol string, price double, volume double, timestamp long, offset long"
    encoded = avro.with_encoded(spark.createDataFrame(rows, schema)).select(
        F.lit(None).cast("binary").alias("key"),
        "value",
        F.lit("trades").alias("topic"),
        F.lit(part).alias("partition"),
        "offset",
        F.timestamp_millis("timestamp").alias("timestamp"),
    )
    encoded.select(*LOG_RECORD.fieldNames()).coalesce(1).write.mode("append").parquet(folder)


def test_a_running_stream_picks_up_new_files_and_stops(spark, tmp_path):
    landing, out = str(tmp_path / "log"), str(tmp_path / "updates")
    at = int(START.timestamp() * 1000)
    _land_trades(spark, landing, [("A", 1.0, at)], 0)
    stream = stream_parquet(spark, landing, LOG_RECORD, glob="*.parquet")
    query = live.start_update_log(live.decoded_trades(stream), out, str(tmp_path / "checkpoint"), write=update_log.writer(out, console=5))
    try:
        query.processAllAvailable()
        _land_trades(spark, landing, [("A", 5.0, at + 1), ("B", 2.0, at)], 1)
        deadline = time.time() + 60
        while time.time() < deadline:
            query.processAllAvailable()
            found = {r["symbol"]: r["close"] for r in update_log.latest(update_log.read(spark, out)).collect()}
            if len(found) == 2:
                break
        assert query.isActive and found == {"A": 5.0, "B": 2.0}
    finally:
        query.stop()
    assert not query.isActive


def test_service_sets_aside_fast_clocks_and_its_state_survives_inspection(spark, tmp_path):
    landing, folder = str(tmp_path / "log"), str(tmp_path / "service")
    at = int(START.timestamp() * 1000)
    _land_trades(spark, landing, [("A", 1.0, at), ("A", 3.0, at + 5), ("A", 2.0, at + 9)], 0)
    # Made up: one trade stamped an hour after its message, one payload that is no Avro datum.
    log = spark.read.schema(LOG_RECORD).parquet(landing)
    ahead = log.where("offset = 0").withColumn("timestamp", F.timestamp_millis(F.lit(at - 3_600_000)))
    broken = log.where("offset = 1").withColumn("value", F.lit(b"\x02").cast("binary"))
    ahead.union(broken).withColumn("partition", F.lit(7)).coalesce(1).write.parquet(str(tmp_path / "bad"))
    spark.read.schema(LOG_RECORD).parquet(str(tmp_path / "bad")).write.mode("append").parquet(landing)

    def start():
        stream = stream_parquet(spark, landing, LOG_RECORD, glob="*.parquet")
        return live.start_service(stream, folder, max_ahead_ms=60_000)

    service = start()
    service.stop()
    aside = {(r["offset"], r["reason"]) for r in live.read_quarantine(spark, service.decoded).collect()}
    assert aside == {(0, live.STAMPED_AHEAD), (1, live.UNDECODABLE)}

    def saved():
        rows = live.saved_candles(spark, f"{folder}/checkpoint").collect()
        return [(r["symbol"], r["open"], r["high"], r["low"], r["close"], r["volume"]) for r in rows]

    assert saved() == [("A", 1.0, 3.0, 1.0, 2.0, 3.0)]
    _land_trades(spark, landing, [("A", 0.5, at + 20)], 1)
    start().stop()
    assert saved() == [("A", 1.0, 3.0, 0.5, 0.5, 4.0)]


@pytest.mark.parametrize("batches,fan_in", [(10_000, 16), (4095, 16), (26, 3), (1, 2), (0, 2)])
def test_merged_folders_hold_every_batch_once(batches, fan_in):
    found = [(0, n) for n in range(batches)]
    level, width = 1, fan_in
    while width <= batches:
        found += [(level, n) for n in range(0, batches - width + 1, width)]
        level, width = level + 1, width * fan_in
    chosen = update_log.cover(found, fan_in)
    assert [n for level, first in chosen for n in range(first, first + fan_in**level)] == list(range(batches))
    assert len(chosen) <= (fan_in - 1) * level


def test_update_log_survives_a_merge_that_failed(spark, tmp_path):
    out = str(tmp_path / "updates")
    at = F.timestamp_millis(F.lit(0))
    one = spark.range(1).select(F.lit("A").alias("symbol"), at.alias("window_start"), at.alias("window_end"))
    one = one.select("*", *[F.lit(1.0).alias(c) for c in ("open", "high", "low", "close", "volume")])
    write = update_log.writer(out, fan_in=2)
    for batch in (0, 1, 2, 3, 3, 4):
        write(one, batch)
    assert sorted(r["batch_id"] for r in update_log.read(spark, out, 2).collect()) == [0, 1, 2, 3, 4]
    assert len(update_log.superseded(spark, out, 2)) == 6
    # As if the job that merged four batches had died before its commit.
    os.rename(f"{out}/level=2/first=0/_SUCCESS", str(tmp_path / "gone"))
    assert sorted(r["batch_id"] for r in update_log.read(spark, out, 2).collect()) == [0, 1, 2, 3, 4]


def _frame(minute, frame_id, value):
    return frame_id, START + timedelta(minutes=minute), value


def test_dedup_over_several_batches_keeps_late_new_frames(spark, tmp_path):
    landing = str(tmp_path / "frames")
    # Made up: copies near and far apart, a new frame that lands late, frames without an id.
    batches = [
        [_frame(0, 1, "a"), _frame(0, 1, "a"), _frame(5, 1, "a"), _frame(40, 1, "a"), _frame(0, None, "n"), _frame(0, None, "n")],
        [_frame(45, 1, "a"), _frame(45, 1, "b"), _frame(12, 2, "late")],
        [_frame(60, 1, "a"), _frame(54, 1, "b")],
    ]
    for rows in batches:
        spark.createDataFrame(rows, FRAME).coalesce(1).write.mode("append").parquet(landing)
        stream = stream_parquet(spark, landing, FRAME, glob="*.parquet")
        query = frame_streams.run_dedup(stream, *[str(tmp_path / n) for n in ("out", "landed", "checkpoint")])
        live.finish(query)
    out = spark.read.schema(FRAME).parquet(str(tmp_path / "out"))
    start = int(START.timestamp())
    found = sorted(((r["t"] - start) // 60, r["frame_id"] or 0, r["value"]) for r in out.withColumn("t", F.unix_seconds("received_at")).collect())
    assert found == [(0, 0, "n"), (0, 0, "n"), (0, 1, "a"), (12, 2, "late"), (40, 1, "a"), (45, 1, "b"), (60, 1, "a")]


def test_streamed_offsets_stay_unique_over_batches(spark, tmp_path):
    frames = [_frame(0, i, '{"type":"trade","data":[{"s":"A","p":1,"v":2,"t":%d}]}' % i) for i in range(40)]
    log, aside = str(tmp_path / "log"), str(tmp_path / "aside")
    write = frame_streams._ingest_batch(log, aside, "trades", 4)
    # The third batch holds no trade, the second and the last are replayed.
    for batch, count in ((0, 40), (1, 40), (1, 40), (2, 0), (3, 40), (3, 40)):
        write(spark.createDataFrame(frames[:count], FRAME).repartition(3), batch)
        if batch:
            # A batch needs the offsets of the one before it only.
            os.rename(f"{log}-offsets/batch={batch - 1}", str(tmp_path / f"gone-{batch}"))
            os.rename(str(tmp_path / f"gone-{batch}"), f"{log}-offsets/batch={batch - 1}")
    rows = frame_streams.read_ingested(spark, log).select("partition", "offset").collect()
    assert len(rows) == len(set(rows)) == 120
    for part in range(4):
        offsets = sorted(r["offset"] for r in rows if r["partition"] == part)
        assert offsets == list(range(len(offsets)))


def _frames_in_two_files(spark, tables_dir):
    """Made-up frames, the table being a folder of two files; one frame lands twice."""
    text = '{"type":"trade","data":[{"s":"A","p":%d.5,"v":1.0,"t":1772409600000}]}'
    rows = [(i, START + timedelta(seconds=i), text % i) for i in range(1, 5)]
    for part in (rows[:2], rows[2:] + [(1, START + timedelta(seconds=9), text % 1)]):
        spark.createDataFrame(part, FRAME).coalesce(1).write.mode("append").parquet(f"{tables_dir}/feed_frames.parquet")


def test_streamed_ingest_reads_a_table_of_several_files(spark, tmp_path):
    _frames_in_two_files(spark, str(tmp_path))
    assert stream_jobs.frame_ingest_stream(spark, str(tmp_path)).count() == 5


def test_streamed_dedup_compares_frames_of_several_files(spark, tmp_path):
    _frames_in_two_files(spark, str(tmp_path))
    kept = stream_jobs.stream_frame_dedup(spark, str(tmp_path))
    assert kept.columns == FRAME.fieldNames()
    assert sorted(r["frame_id"] for r in kept.collect()) == [1, 2, 3, 4]


def test_batches_take_files_up_to_a_size(spark, tmp_path):
    landing = str(tmp_path / "log")
    for part in range(3):
        _land_trades(spark, landing, [("A", 1.0, int(START.timestamp() * 1000))], part)
    for most, batches in ((1, 3), (1 << 20, 1)):
        trades = live.decoded_trades(stream_parquet(spark, landing, LOG_RECORD, max_bytes_per_trigger=most))
        run = live.run_update_log(spark, trades, str(tmp_path / f"out-{most}"), str(tmp_path / f"checkpoint-{most}"))
        assert len([p for p in run.progress if p["input_rows"]]) == batches


def test_candle_streams_hold_their_state_in_few_partitions(spark, tmp_path, monkeypatch):
    landing, checkpoint = str(tmp_path / "log"), str(tmp_path / "checkpoint")
    _land_trades(spark, landing, [("A", 1.0, int(START.timestamp() * 1000))], 0)
    monkeypatch.setattr(live, "CANDLE_PARTITIONS", 2)
    live.run_update_log(spark, live.decoded_trades(stream_parquet(spark, landing, LOG_RECORD)), str(tmp_path / "out"), checkpoint)
    assert len([n for n in os.listdir(f"{checkpoint}/state/0") if n.isdigit()]) == 2


def test_keyed_batches_go_on_where_the_last_one_ended(spark, tmp_path):
    log = str(tmp_path / "log")
    for batch, places in enumerate([[2, 1], [], [4, 3]]):
        rows = spark.createDataFrame([(key, at) for key in (b"A", b"B", b"C") for at in places], "key binary, at int")
        for _ in range(2):  # the second time as after a failure
            frame_streams.append_keyed_batch(rows, log, batch, 2, ["at", "key"])
    found = spark.read.parquet(log).orderBy("partition", "offset").collect()
    assert len(found) == len({(r["partition"], r["offset"]) for r in found}) == 12
    for key in (b"A", b"B", b"C"):
        mine = [r for r in found if bytes(r["key"]) == key]
        assert [r["at"] for r in mine] == [1, 2, 3, 4] and len({r["partition"] for r in mine}) == 1
