"""Bare Avro datums of the trade record, as Spark columns.

The log carries each trade as one bare Avro datum (no container header, no
schema id) of::

    record Trade {
      union {null, array<string>} trade_conditions = null;
      string symbol; double price; double volume; long timestamp;
    }

Encoding is built from Spark's own expressions (bit shifts, ``hex`` and
``unhex``), so it runs inside the JVM next to the scan and needs no Python
worker.  The pieces of the binary encoding are:

* ``long`` and lengths: zig-zag, then a base-128 varint, low group first;
* ``string``: the UTF-8 byte length as a long, then the bytes;
* ``double``: the 8 IEEE-754 bytes, little-endian;
* union: the branch index as a long (0 null, 1 array);
* array: one block (item count as a long, then the items) and a 0 count;
  an empty array is the single 0 count.

Decoding walks a variable-length byte layout that Spark's expressions cannot
express, so it runs as ``mapInArrow``: each task decodes whole Arrow batches, all
payloads of one at a time (see ``avro_batches``).  It accepts every valid encoding of
the schema, including array blocks with a negative count (followed by the
block's byte size), and rejects anything that is not exactly one complete
datum.  When Spark's Avro module is on the classpath, ``from_avro`` and
``to_avro`` do the same job and can replace these.
"""

from __future__ import annotations

import struct
import sys

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickbars.functions import avro_batches
from tickbars.schemas import TRADE_FIELDS

# ---------------------------------------------------------------- encoding


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _hex_byte(c: Column) -> Column:
    return F.lpad(F.hex(c), 2, "0")


def zigzag(c: Column | str) -> Column:
    """Zig-zag mapping of a signed BIGINT to an unsigned one (held in a BIGINT)."""
    n = _col(c).cast("long")
    return F.shiftleft(n, 1).bitwiseXOR(F.shiftright(n, 63))


def varint_hex(c: Column | str) -> Column:
    """Hex text of the Avro ``long`` encoding of ``c``: zig-zag, then 7-bit groups."""
    zz = zigzag(c)
    pieces = []
    for i in range(10):
        rest = F.shiftrightunsigned(zz, 7 * i)
        more = F.shiftrightunsigned(zz, 7 * (i + 1)) != F.lit(0) if i < 9 else F.lit(False)
        byte = rest.bitwiseAND(F.lit(127)).bitwiseOR(F.when(more, F.lit(128)).otherwise(F.lit(0)))
        piece = _hex_byte(byte)
        pieces.append(piece if i == 0 else F.when(rest != F.lit(0), piece))
    return F.concat_ws("", *pieces)


def string_hex(c: Column | str) -> Column:
    """Hex text of the Avro ``string`` encoding: byte length, then the UTF-8 bytes."""
    s = _col(c)
    return F.concat(varint_hex(F.octet_length(s)), F.hex(s))


def double_bits(c: Column | str) -> Column:
    """The raw IEEE-754 bits of a double as a BIGINT (NaN payloads kept)."""
    d = _col(c).cast("double")
    # Reflection cannot pass a null to a primitive parameter, so nulls stay null here.
    return F.when(d.isNotNull(), F.java_method(F.lit("java.lang.Double"), F.lit("doubleToRawLongBits"), d).cast("long"))


def double_hex(c: Column | str) -> Column:
    """Hex text of the 8 little-endian bytes of a double."""
    h = F.lpad(F.hex(double_bits(c)), 16, "0")
    return F.concat(*[F.substring(h, 2 * i + 1, 2) for i in reversed(range(8))])


def conditions_hex(c: Column | str) -> Column:
    """Hex text of the ``null | array<string>`` union."""
    arr = _col(c)
    items = F.array_join(
        F.transform(
            arr,
            lambda x: F.when(x.isNotNull(), string_hex(x)).otherwise(
                F.raise_error(F.lit("trade_conditions holds a null code, which the schema cannot encode"))
            ),
        ),
        "",
    )
    block = F.when(F.size(arr) == F.lit(0), F.lit("00")).otherwise(
        F.concat(varint_hex(F.size(arr)), items, F.lit("00"))
    )
    return F.when(arr.isNull(), F.lit("00")).otherwise(F.concat(F.lit("02"), block))


def _required(c: Column, name: str) -> Column:
    return F.when(c.isNotNull(), c).otherwise(F.raise_error(F.lit(f"trade field {name} is null")))


def encode_trade(
    trade_conditions: Column | str = "trade_conditions",
    symbol: Column | str = "symbol",
    price: Column | str = "price",
    volume: Column | str = "volume",
    timestamp: Column | str = "timestamp",
    strict: bool = True,
) -> Column:
    """The bare Avro datum of one trade as BINARY.

    A null required field fails the job; with ``strict=False`` it makes the
    whole datum null instead (``concat`` of a null is null).
    """

    def req(c: Column, name: str) -> Column:
        return _required(c, name) if strict else c

    return F.unhex(
        F.concat(
            conditions_hex(trade_conditions),
            req(string_hex(symbol), "symbol"),
            req(double_hex(price), "price"),
            req(double_hex(volume), "volume"),
            req(varint_hex(timestamp), "timestamp"),
        )
    )


# The expression encoder above reads a double's bits by reflection and loops over
# condition lists with a higher-order function, both evaluated row by row outside
# generated code; ``with_encoded`` builds the same bytes for whole Arrow batches.
# ``encode_datum`` and ``decode_datum`` state the layout for a single trade.


def _long_bytes(n: int, out: bytearray) -> None:
    zz = ((n << 1) ^ (n >> 63)) & 0xFFFFFFFFFFFFFFFF
    while zz > 0x7F:
        out.append((zz & 0x7F) | 0x80)
        zz >>= 7
    out.append(zz)


def _string_bytes(s: str, out: bytearray) -> None:
    raw = s.encode("utf-8")
    _long_bytes(len(raw), out)
    out += raw


def encode_datum(conditions, symbol, price, volume, timestamp) -> bytes:
    """The bare Avro datum of one trade; raises ValueError on a null required field."""
    if symbol is None or price is None or volume is None or timestamp is None:
        raise ValueError("a required trade field is null")
    out = bytearray()
    if conditions is None:
        out.append(0)
    else:
        out.append(2)
        if conditions:
            _long_bytes(len(conditions), out)
            for code in conditions:
                if code is None:
                    raise ValueError("trade_conditions holds a null code, which the schema cannot encode")
                _string_bytes(code, out)
        out.append(0)
    _string_bytes(symbol, out)
    out += struct.pack("<dd", price, volume)
    _long_bytes(timestamp, out)
    return bytes(out)


def with_encoded(
    df: DataFrame, out: str = "value", fields: list[str] | None = None, strict: bool = True, keep: list[str] | None = None
) -> DataFrame:
    """``df`` plus ``out``: the bare Avro datum of each row's trade fields, built per Arrow batch.

    ``fields`` names the five trade columns in schema order (default: the
    trade field names), ``keep`` the other columns to return (default: all).  A null
    required field fails the job, or with ``strict=False`` gives a null datum.
    """
    names = fields or TRADE_FIELDS.fieldNames()
    kept = df.columns if keep is None else list(keep)

    def encode(batches):
        for batch in batches:
            value = avro_batches.encode(*[batch.column(c) for c in names], strict=strict)
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in kept], value], names=[*kept, out])

    return df.mapInArrow(encode, T.StructType([*[df.schema[c] for c in kept], T.StructField(out, T.BinaryType(), True)]))


# ---------------------------------------------------------------- decoding

DECODED = T.StructType([T.StructField("error", T.StringType(), True)] + TRADE_FIELDS.fields)


class _Bad(Exception):
    pass


def _read_long(buf: bytes, pos: int) -> tuple[int, int]:
    raw = 0
    shift = 0
    while True:
        if pos >= len(buf):
            raise _Bad("truncated long")
        b = buf[pos]
        pos += 1
        raw |= (b & 0x7F) << shift
        if not b & 0x80:
            break
        shift += 7
        if shift > 63:
            raise _Bad("long longer than ten bytes")
    if raw >= 1 << 64:
        raise _Bad("long out of range")
    return (raw >> 1) ^ -(raw & 1), pos


def _read_string(buf: bytes, pos: int) -> tuple[str, int]:
    size, pos = _read_long(buf, pos)
    if size < 0 or pos + size > len(buf):
        raise _Bad("bad string length")
    # Malformed UTF-8 is replaced, as the Java Avro reader does.
    return buf[pos : pos + size].decode("utf-8", errors="replace"), pos + size


def _read_double(buf: bytes, pos: int) -> tuple[float, int]:
    if pos + 8 > len(buf):
        raise _Bad("truncated double")
    return struct.unpack_from("<d", buf, pos)[0], pos + 8


def decode_datum(buf: bytes) -> tuple:
    """One payload to ``(conditions, symbol, price, volume, timestamp)``; raises on bad bytes."""
    branch, pos = _read_long(buf, 0)
    if branch == 0:
        conditions = None
    elif branch == 1:
        conditions = []
        while True:
            count, pos = _read_long(buf, pos)
            if count == 0:
                break
            if count < 0:
                count = -count
                _, pos = _read_long(buf, pos)
            if count > len(buf) - pos:
                raise _Bad("array count beyond the payload")
            for _ in range(count):
                item, pos = _read_string(buf, pos)
                conditions.append(item)
    else:
        raise _Bad("union branch out of range")
    symbol, pos = _read_string(buf, pos)
    price, pos = _read_double(buf, pos)
    volume, pos = _read_double(buf, pos)
    timestamp, pos = _read_long(buf, pos)
    if pos != len(buf):
        raise _Bad("trailing bytes after the datum")
    return conditions, symbol, price, volume, timestamp


# Ship the codec by value, so executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def with_decoded(df: DataFrame, value: str = "value", out: str = "_decoded", keep: list[str] | None = None) -> DataFrame:
    """``df`` plus ``out``: STRUCT<error, trade fields> of each payload; ``error`` is null when it decoded.

    ``keep`` names the other columns to return (default: all).  Runs as ``mapInArrow``:
    each task decodes whole Arrow batches in one Python worker, with no shuffle; it works
    on batch and streaming frames.
    """
    kept = df.columns if keep is None else list(keep)

    def decode(batches):
        for batch in batches:
            trades = avro_batches.decode(batch.column(value), DECODED.fieldNames())
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in kept], trades], names=[*kept, out])

    return df.mapInArrow(decode, T.StructType([*[df.schema[c] for c in kept], T.StructField(out, DECODED, False)]))
