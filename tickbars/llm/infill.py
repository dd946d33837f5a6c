"""Fill-in-the-middle training texts, made and undone by rotating blocks in place.

A text is cut at two line ends into prefix, middle and suffix.  A mark goes before each
part, in one buffer, and the parts change places by rotation: two neighbouring blocks swap
when each is reversed and then both together.  The other way round the same rotations give
the text back, byte for byte.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
#: Order of the parts in the result; plain texts stay as they are.
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"
INFILL = "struct<form:string,output:string,n:bigint,prefix_chars:bigint,middle_chars:bigint>"
#: Texts taken from Arrow at a time.
STEP = 256


def swap_blocks(buffer: bytearray, start: int, cut: int) -> None:
    """Exchange ``buffer[start:cut]`` and ``buffer[cut:]`` by three reversals."""
    for low, high in ((start, cut), (cut, len(buffer)), (start, len(buffer))):
        buffer[low:high] = buffer[low:high][::-1]


def cuts(text: bytes, first: int, second: int) -> tuple[int, int, int]:
    """Lines in ``text``, and the two line ends, in bytes, that the numbers pick, smaller first."""
    ends = [0, *(np.flatnonzero(np.frombuffer(text, np.uint8) == 10) + 1).tolist()]
    if ends[-1] < len(text):
        ends.append(len(text))
    low, high = sorted((first % len(ends), second % len(ends)))
    return len(ends) - 1, ends[low], ends[high]


def rotate(text: bytes, low: int, high: int, form: str) -> bytes:
    """The marked parts of ``text`` in the order of ``form``."""
    buffer = bytearray(text)
    for at, mark in ((high, SUFFIX), (low, MIDDLE), (0, PREFIX)):
        buffer[at:at] = mark
    suffix = high + len(PREFIX) + len(MIDDLE)
    swap_blocks(buffer, low + len(PREFIX) if form == PREFIX_FIRST else 0, suffix)
    return bytes(buffer)


def restore(output: bytes, form: str) -> bytes:
    """The text that ``rotate`` or a plain form made ``output`` from."""
    if form == PLAIN:
        return output
    buffer = bytearray(output)
    if form == PREFIX_FIRST:
        swap_blocks(buffer, buffer.index(SUFFIX), buffer.index(MIDDLE))
    else:
        swap_blocks(buffer, 0, buffer.index(PREFIX))
    for mark in (SUFFIX, MIDDLE, PREFIX):
        at = buffer.index(mark)
        del buffer[at : at + len(mark)]
    return bytes(buffer)


def _chars(text: bytes) -> int:
    """Code points of UTF-8 bytes: all bytes but those that continue one."""
    return len(text) - int(np.count_nonzero(np.frombuffer(text, np.uint8) & 0xC0 == 0x80))


def infill(text: bytes, key: str, rate: int, suffix_first: int, seed: int) -> tuple[str, bytes, int, int | None, int | None]:
    """(form, output, lines, characters of the prefix, of the middle) of one text."""
    digest = sha256(f"{seed}:{key}".encode()).digest()
    first, second, third, fourth = (int.from_bytes(digest[i : i + 4]) for i in range(0, 16, 4))
    n, low, high = cuts(text, first, second)
    if not text or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)) or third % 100 >= rate:
        return PLAIN, text, n, None, None
    form = SUFFIX_FIRST if fourth % 100 < suffix_first else PREFIX_FIRST
    return form, rotate(text, low, high, form), n, _chars(text[:low]), _chars(text[low:high])


def _strings(values: list[bytes]) -> pa.Array:
    return pa.array(values, pa.binary()).view(pa.string())


def fill_in_middle(
    rows: DataFrame, key: str = "doc_id", text: str = "text", rate: int = 100, suffix_first: int = 50, seed: int = 7
) -> DataFrame:
    """``rows`` with ``infill``: the text rearranged for filling in its middle.

    ``rate`` percent of the texts are rearranged, ``suffix_first`` percent of those with
    the suffix first.  ``key`` and ``seed`` alone decide about a text and its cuts, so
    rows with equal keys are treated alike, those with a null key like an empty one.  A
    null text counts as empty; an empty text and one that holds a mark stay plain.  A
    column named ``infill`` is replaced, other columns stay.
    """
    others = [c for c in rows.columns if c.lower() != "infill"]
    keyed = rows.select(*others, F.struct(F.coalesce(F.col(key).cast("string"), F.lit("")), F.coalesce(text, F.lit(""))).alias("__in"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, STEP):
                part = batch.slice(at, STEP)
                keys, texts = part.column(part.num_columns - 1).flatten()
                made = [infill(t, k, rate, suffix_first, seed) for k, t in zip(keys.to_pylist(), texts.cast(pa.binary()).to_pylist())]
                form, output, *numbers = zip(*made)
                columns = [pa.array(form), _strings(output), *[pa.array(c, pa.int64()) for c in numbers]]
                out = pa.StructArray.from_arrays(columns, names=["form", "output", "n", "prefix_chars", "middle_chars"])
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], out], names=[*others, "infill"])

    return keyed.mapInArrow(run, rows.select(*others).withColumn("infill", F.lit(None).cast(INFILL)).schema)


def restore_texts(rows: DataFrame, infill: str = "infill", out: str = "restored") -> DataFrame:
    """``rows`` with ``out``, the text rebuilt from the output and form in ``infill``; null where that is null.

    A column named ``out`` is replaced, other columns stay.
    """
    others = [c for c in rows.columns if c.lower() != out.lower()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, STEP):
                part = batch.slice(at, STEP)
                made = part.column(others.index(infill))
                forms, outputs = (made.field(made.type.get_field_index(n)) for n in ("form", "output"))
                texts = [
                    None if form is None else restore(output, form)
                    for form, output in zip(forms.to_pylist(), outputs.cast(pa.binary()).to_pylist())
                ]
                yield pa.RecordBatch.from_arrays([*part.columns, _strings(texts)], names=[*others, out])

    return rows.select(*others).mapInArrow(run, rows.select(*others).withColumn(out, F.lit(None).cast("string")).schema)
