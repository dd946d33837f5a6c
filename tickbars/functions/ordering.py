"""Order keys that keep candle aggregation on the hash path.

``min_by(price, struct(...))`` is exact but forces a sort-based aggregate with a
sort on both sides of the shuffle.  A single ``DECIMAL(38,0)`` key packing the
order components keeps the partial/final ``HashAggregate`` pair: each component
is a non-negative integer below a stated bound, and the key is the mixed-radix
number they form, so comparing keys compares the components lexicographically.

Inside one candle only the time *within* the window matters, so the first
component is ``timestamp mod width`` rather than the full timestamp.  That
leaves room for a full 64-bit tie breaker such as a sequence number or a log
offset.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickbars.functions.time import window_offset_ms

MAX_KEY = 10**38
KEY_TYPE = "decimal(38,0)"

LONG_BOUND = 2**63  # any non-negative BIGINT
INT_BOUND = 2**31  # any non-negative INT


class OrderPart:
    """One component of a packed order key: a non-negative integer below ``bound``.

    ``checked`` parts are guarded at run time: a value outside ``[0, bound)``
    fails the job instead of silently misordering rows.
    """

    def __init__(self, column: Column, bound: int, name: str, checked: bool = True):
        self.column = column
        self.bound = int(bound)
        self.name = name
        self.checked = checked


def _dec(value: int) -> Column:
    return F.lit(Decimal(value)).cast(KEY_TYPE)


def packed_key(parts: list[OrderPart]) -> Column:
    """Pack ``parts`` into one ``DECIMAL(38,0)`` that sorts like the tuple."""
    total = 1
    for part in parts:
        total *= part.bound
    if total > MAX_KEY:
        names = ", ".join(p.name for p in parts)
        raise ValueError(f"order key ({names}) needs {total:.3e} values; DECIMAL(38,0) holds 1e38")
    key = None
    for part in parts:
        value = part.column
        if part.checked:
            value = F.when(
                (value >= F.lit(0)) & (value < _dec(part.bound)),
                value,
            ).otherwise(F.raise_error(F.lit(f"order component {part.name} outside [0, {part.bound})")))
        value = value.cast(KEY_TYPE)
        key = value if key is None else key * _dec(part.bound) + value
    return key


def sortable_double(c: Column) -> Column:
    """A non-negative integer below 2**64 that orders doubles like Spark does.

    Uses the IEEE bit pattern (NaN canonicalised, so NaN sorts above +infinity,
    as in Spark's own ordering); negative doubles have their order reversed.
    -0.0 sorts just below 0.0.
    """
    d = c.cast("double")
    bits = F.when(d.isNotNull(), F.java_method(F.lit("java.lang.Double"), F.lit("doubleToLongBits"), d)).cast("long")
    return F.when(bits >= 0, bits.cast(KEY_TYPE) + _dec(2**63)).otherwise((F.lit(-1) - bits).cast(KEY_TYPE))


def in_window(millis: Column | str, width_ms: int) -> OrderPart:
    """Time within the window: the leading order component of every candle key."""
    return OrderPart(window_offset_ms(millis, width_ms), width_ms, "time in window", checked=False)


def seq_part(c: Column | str = "seq") -> OrderPart:
    return OrderPart(F.col(c) if isinstance(c, str) else c, LONG_BOUND, "seq")


def price_part(c: Column | str = "price") -> OrderPart:
    col = F.col(c) if isinstance(c, str) else c
    return OrderPart(sortable_double(col), 2**64, "price", checked=False)


def trade_order_key(width_ms: int, tiebreak: list[OrderPart], millis: Column | str = "timestamp") -> Column:
    """Order of trades inside one candle: time in window, then ``tiebreak``."""
    return packed_key([in_window(millis, width_ms)] + list(tiebreak))
