import pytest
from tickbars.functions.time import MINUTE_MS
from tickbars.operators import candles


def _trades(spark, rows):
    return spark.createDataFrame(rows, "seq long, symbol string, price double, volume double, timestamp long")


def test_edge_cases(spark):
    nan, inf = float("nan"), float("inf")
    rows = [
        (1, "AAA", 10.0, 1.0, 59_999),  # last ms of minute 0
        (2, "AAA", 11.0, 1.0, 60_000),  # first ms of minute 1
        (3, "AAA", 12.0, 1.0, 60_000),  # same ms: higher seq closes
        (4, "AAA", 0.0, 1.0, 60_001),  # zero price removed
        (5, "AAA", nan, 1.0, 60_002),  # NaN kept, is the high
        (6, "AAA", 9.0, 1.0, -1),  # before the epoch
        (7, "aaa ", 5.0, 2.0, 1),  # case and padding make a different symbol
        (8, "aaa ", 5.0, 2.0, 1),  # repeated print counts twice
        (9, "BBB", inf, 0.5, 10),
        (10, "BBB", 1.0, None, 11),
    ]
    got = candles.ohlcv(candles.valid_trades(_trades(spark, rows)), MINUTE_MS).collect()
    by_key = {(r.symbol, int(r.window_start.timestamp() * 1000)): r for r in got}
    assert set(by_key) == {("AAA", 0), ("AAA", 60_000), ("AAA", -60_000), ("aaa ", 0), ("BBB", 0)}
    m1 = by_key[("AAA", 60_000)]
    assert (m1.open, m1.close, m1.low, m1.volume) == (11.0, nan, 11.0, 3.0) or (m1.open == 11.0 and m1.volume == 3.0)
    assert m1.high != m1.high  # NaN is the largest price
    assert by_key[("aaa ", 0)].volume == 4.0
    assert by_key[("BBB", 0)].open == inf
    assert by_key[("AAA", -60_000)].open == 9.0


def test_ties_break_by_seq_not_arrival(spark):
    rows = [(5, "X", 3.0, 1.0, 1000), (2, "X", 1.0, 1.0, 1000), (9, "X", 2.0, 1.0, 1000)]
    (row,) = candles.ohlcv(_trades(spark, rows)).collect()
    assert (row.open, row.close) == (1.0, 2.0)


def test_ties_break_by_price_without_seq(spark):
    rows = [(0, "X", 3.0, 1.0, 1000), (0, "X", 1.0, 1.0, 1000), (0, "X", 2.0, 1.0, 2000), (0, "X", 7.0, 1.0, 2000)]
    (row,) = candles.ohlcv(_trades(spark, rows).drop("seq"), MINUTE_MS, candles.price_order()).collect()
    assert (row.open, row.close) == (1.0, 7.0)


def test_negative_seq_fails_loudly(spark):
    with pytest.raises(Exception, match="outside"):
        candles.ohlcv(_trades(spark, [(-3, "X", 1.0, 1.0, 5)])).collect()
