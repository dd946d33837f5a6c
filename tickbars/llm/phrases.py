"""Phrases whose words occur together more often than apart, by counting longest windows only.

1. Every word gives one window: itself and the words that follow in its piece of text, up
   to the longest phrase; beyond the piece's end the window is filled with empty words.
   Each task counts equal windows of its texts before they are shuffled.
2. The windows hold every shorter phrase as their beginning.  Spark's ROLLUP over the word
   columns sums them, so one pass gives the frequencies of all lengths, down to single
   words and the number of all words.
3. A phrase is scored against its parts; phrases that mostly occur in a longer one go.
"""

from __future__ import annotations

from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickbars.llm.common import stored

#: Characters that end a piece of text, and those between its words.
BREAKS, SPACES = b".,;:!?\n\x0b\x0c\r", b" \t"
TABLE = bytes.maketrans(
    ascii_uppercase.encode() + BREAKS + SPACES, ascii_lowercase.encode() + b"\n" * len(BREAKS) + b" " * len(SPACES)
)
#: Parts of a group whose phrases are ranked on their own before they are ranked together.
PARTS = 16
#: Bytes of text counted at a time.
CHUNK = 16 << 20


def code_of(word: bytes, seed: int) -> int:
    """A word's code; the empty word, which fills windows up, has 0."""
    return xxhash.xxh64_intdigest(word, seed) - (1 << 63) if word else 0


def split_words(text: bytes) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The words of ``text`` in order, and the number of the piece that each stands in."""
    data = np.frombuffer(text.translate(TABLE), np.uint8)
    inside = (data != 10) & (data != 32)
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    start, size = edges[::2], edges[1::2] - edges[::2]
    offsets = np.concatenate([[0], np.cumsum(size)]).astype(np.int32)
    words = pa.Array.from_buffers(pa.binary(), len(size), [None, pa.py_buffer(offsets), pa.py_buffer(data[inside])])
    return words.dictionary_encode(), np.cumsum(data == 10, dtype=np.int32)[start]


def count_windows(text: bytes, longest: int, seed: int) -> tuple[list[np.ndarray], np.ndarray]:
    """The distinct windows of ``text``, one column of word codes per place, and how often each occurs."""
    words, piece = split_words(text)
    known = np.array([0, *[code_of(w, seed) for w in words.dictionary.to_pylist()]], np.int64)
    code = words.indices.to_numpy().astype(np.int64) + 1
    window = [code]
    for step in range(1, longest):
        later = np.zeros_like(code)
        later[:-step] = np.where(piece[step:] == piece[:-step], code[step:], 0)
        window.append(later)
    # Windows as numbers, as long as they fit, of one or more places each.
    bits = len(known).bit_length()
    groups = [window[i : i + 62 // bits] for i in range(0, longest, 62 // bits)]
    keys = []
    for group in groups:
        key = group[0]
        for part in group[1:]:
            key = key << bits | part
        keys.append(key)
    if len(keys) == 1:
        found = np.sort(keys[0])
        first = np.flatnonzero(np.concatenate([[True], found[1:] != found[:-1]])[: len(found)])
        keys = [found[first]]
    else:
        order = np.lexsort(keys[::-1])
        changed = np.any([k[order][1:] != k[order][:-1] for k in keys], axis=0)
        first = np.flatnonzero(np.concatenate([[True], changed])[: len(order)])
        keys = [k[order][first] for k in keys]
    places = []
    for key, group in zip(keys, groups):
        places += [key >> bits * (len(group) - 1 - i) & (1 << bits) - 1 for i in range(len(group))]
    return [known[p] for p in places], np.diff(first, append=len(code))


def _chunks(texts: pa.Array) -> Iterator[bytes]:
    """The texts joined by line ends, about ``CHUNK`` bytes at a time."""
    held, size = [], 0
    for text in texts:
        held.append(text.as_py())
        size += len(held[-1])
        if size >= CHUNK:
            yield b"\n".join(held)
            held, size = [], 0
    if held:
        yield b"\n".join(held)


def _texts_by_group(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[bytes, bytes]]:
    """The batches' texts, chunk by chunk, each with its group's name after a line end, which no word holds."""
    for batch in batches:
        groups = batch.column(0).dictionary_encode()
        for i, name in enumerate(groups.dictionary.to_pylist()):
            mine = batch.column(1).filter(pa.array(groups.indices.to_numpy() == i)).cast(pa.binary())
            for chunk in _chunks(mine):
                yield f"\n{name}".encode(), chunk


def vocabulary(texts: DataFrame) -> tuple[DataFrame, int]:
    """All words and groups of the corpus with their codes (word, code), and the seed under which no two codes are equal."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name, chunk in _texts_by_group(batches):
            found = pa.concat_arrays([pa.array([name]), split_words(chunk)[0].dictionary])
            yield pa.RecordBatch.from_arrays([found.view(pa.string())], names=["word"])

    words = stored(texts.mapInArrow(run, "word string").distinct(), "words")
    seed = 0
    while True:
        def coded(batches: Iterator[pa.RecordBatch], seed: int = seed) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                codes = [code_of(w, seed) for w in batch.column(0).cast(pa.binary()).to_pylist()]
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(codes, pa.int64())], names=["word", "code"])

        known = stored(words.mapInArrow(coded, "word string, code long"), "word-codes")
        if known.groupBy("code").count().where("count > 1 or code = 0").isEmpty():
            return known, seed
        seed += 1


def phrase_counts(texts: DataFrame, seed: int, longest: int, least: int) -> DataFrame:
    """(lang, w1 .. wN, words, n): how often each phrase of up to ``longest`` words occurs, if ``least`` times or more.

    The group and the phrase's words are codes under ``seed``; ``words`` is their number and
    later columns are null.  Length 0 gives the number of all words of the group, however few.
    """
    names = [f"w{i + 1}" for i in range(longest)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name, chunk in _texts_by_group(batches):
            codes, counts = count_windows(chunk, longest, seed)
            label = np.full(len(counts), code_of(name, seed))
            yield pa.RecordBatch.from_arrays([*map(pa.array, [label, *codes, counts])], names=["lang", *names, "n"])

    windows = texts.mapInArrow(run, f"lang long, {', '.join(f'{n} long' for n in names)}, n long")
    # Windows with equal first words meet in one task.  A word that makes its phrase too rare
    # is left out there, from the last one back, so few rows are left to sum.
    counted = windows.repartition("lang", *names[: min(2, longest - 1)])
    for size in range(longest, 1, -1):
        counted = counted.groupBy("lang", *names).agg(F.sum("n").alias("n"))
        often = F.col("n") if size == longest else F.sum("n").over(Window.partitionBy("lang", *names[:size]))
        dropped = names[size - 1]
        counted = counted.withColumn(dropped, F.when(often >= int(least), F.col(dropped)).otherwise(F.lit(0)))
    sizes = " + ".join(f"1 - grouping({n})" for n in names)
    # A phrase that a piece's end cuts off ends in an empty word.
    cut_off = " or ".join(f"grouping({n}) = 0 and {n} = 0" for n in names)
    columns = ", ".join(names)
    return texts.sparkSession.sql(
        f"select lang, {columns}, cast({sizes} as int) as words, sum(n) as n from {{windows}} group by lang, rollup({columns}) "
        f"having ({sizes} = 0 or sum(n) >= {int(least)}) and not ({cut_off})",
        windows=counted,
    )


def _score(a: Column, left: Column, right: Column) -> Column:
    """floor(1,000,000 * a * a / (left * right)), exact for counts up to 10**16."""
    wide = [c.cast("decimal(19,0)") for c in (a, left, right)]
    return F.call_function("div", wide[0] * wide[0] * F.lit(1_000_000), wide[1] * wide[2])


def collocations(
    rows: DataFrame, group: str = "lang", text: str = "text", longest: int = 3, least: int = 10, covered: int = 50, top: int = 2000
) -> DataFrame:
    """Per group the ``top`` phrases of 2 to ``longest`` words by how much their words belong together.

    (lang, rank, phrase, a, l, r, n, score).  ``a`` is the phrase's frequency, ``l`` and
    ``r`` those of its two parts at the cut that scores lowest, ``n`` the words of the
    group; score is floor(1,000,000 * a * a / (l * r)).  Phrases with ``a`` under ``least``
    are no candidates, and one goes if a longer candidate holds it in ``covered`` percent of
    its occurrences or more.  Null texts count as empty and a null group is ``und``; ties
    go to the more frequent phrase, then to the smaller text.  Repeated rows count each
    time; other columns are ignored.
    """
    texts = rows.select(F.coalesce(F.col(group).cast("string"), F.lit("und")), F.coalesce(F.col(text), F.lit("")))
    known, seed = vocabulary(texts)
    counts = stored(phrase_counts(texts, seed, longest, least), "phrase-counts")
    names = [f"w{i + 1}" for i in range(longest)]

    def frequencies(words: list[str], count: str) -> DataFrame:
        """Frequencies of phrases as long as ``words``, whose columns get those names."""
        found = counts.where(F.col("words") == len(words))
        return found.select("lang", *[F.col(n).alias(w) for n, w in zip(names, words)], F.col("n").alias(count))

    scored, covering = [], []
    for size in range(longest, 1, -1):
        words = names[:size]
        phrases = frequencies(words, "a")
        if covering:
            inside = covering[0]
            for other in covering[1:]:
                inside = inside.unionByName(other)
            largest = inside.where(F.col("size") == size).groupBy("lang", *words).agg(F.max("longer").alias("longer"))
            phrases = phrases.join(largest, ["lang", *words], "left").where(
                F.col("longer").isNull() | (F.col("longer").cast("decimal(38,0)") * 100 < F.col("a").cast("decimal(19,0)") * covered)
            ).drop("longer")
        for part in range(2, size):
            for at in range(size - part + 1):
                held = frequencies(words, "longer").select(
                    "lang",
                    *[F.col(w).alias(n) for w, n in zip(words[at : at + part], names)],
                    *[F.lit(None).cast("long").alias(n) for n in names[part:]],
                    F.lit(part).alias("size"),
                    "longer",
                )
                covering.append(held)
        options = []
        for cut in range(1, size):
            left, right = f"l{cut}", f"r{cut}"
            phrases = phrases.join(frequencies(words[:cut], left), ["lang", *words[:cut]])
            phrases = phrases.join(frequencies(words[cut:], right), ["lang", *words[cut:]])
            score = _score(F.col("a"), F.col(left), F.col(right))
            options.append(F.struct(score.alias("score"), F.lit(cut).alias("cut"), F.col(left).alias("l"), F.col(right).alias("r")))
        lowest = options[0] if len(options) == 1 else F.least(*options)
        for word in words:
            spelled = known.select(F.col("code").alias(word), F.col("word").alias(f"{word}_text"))
            phrases = phrases.join(spelled, word)
        phrase = F.concat_ws(" ", *[f"{word}_text" for word in words])
        scored.append(phrases.select("lang", phrase.alias("phrase"), "a", lowest.alias("at")))
    together = scored[0]
    for other in scored[1:]:
        together = together.unionByName(other)
    # The best of each part of a group first, so that one task never ranks all of its phrases.
    best = together.withColumn("part", F.pmod(F.hash("phrase"), F.lit(PARTS)))
    for ranked in (["lang", "part"], ["lang"]):
        order = Window.partitionBy(*ranked).orderBy(F.desc("at.score"), F.desc("a"), "phrase")
        best = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    group_names = known.select(F.col("code").alias("lang"), F.substring("word", 2, 1 << 30).alias("name"))
    totals = counts.where("words = 0").select("lang", "n").join(group_names, "lang")
    return best.join(totals, "lang").select(
        F.col("name").alias("lang"), F.col("rank").cast("long").alias("rank"), "phrase", "a", "at.l", "at.r", "n", F.col("at.score").alias("score")
    )
