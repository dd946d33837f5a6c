"""Language identification: averaged hashed subword embeddings and a linear softmax.

A text is the average of the embeddings of its one- to three-letter runs; anything
that is not a letter counts as a word end.  Embeddings and softmax are trained together
by stochastic gradient descent on a bounded sample.  Scores are calibrated on part of
that sample: a temperature makes them read as chances, and a text is rejected when its
score is nearer to a blind guess than to the lowest scores seen for correct labels.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKET_BITS = 14
LONGEST = 3
UNDETERMINED = "und"
#: Characters of a text hashed at a time.
SLICE = 1 << 20
_LETTER = np.array([chr(i).isalpha() for i in range(sys.maxunicode + 1)])


def subwords(text: str) -> np.ndarray:
    """Bucket of every one- to three-letter run of ``text``, word ends included; empty without letters."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    letter = _LETTER[codes]
    if not letter.any():
        return np.empty(0, dtype=np.uint32)
    codes = np.where(letter, codes, np.uint32(0))
    codes = codes[letter | np.concatenate([[True], letter[:-1]])]
    codes = np.concatenate([np.zeros(1, np.uint32), codes, np.zeros(1, np.uint32)])
    state, runs = np.zeros(len(codes), np.uint32), []
    for n in range(LONGEST):
        tail = codes[n:]
        state = (state[: len(tail)] + tail + np.uint32(n + 1)) * np.uint32(2654435761)
        state ^= state >> np.uint32(15)
        runs.append(state >> np.uint32(32 - BUCKET_BITS))
    return np.concatenate(runs)


@dataclass
class LanguageModel:
    """``scores[bucket]`` is the bucket's embedding times the softmax weights."""

    languages: list[str]
    scores: np.ndarray
    bias: np.ndarray
    temperature: float
    threshold: float

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """(language, score, rejected); ``und``, 0 and rejected for null or without letters."""
        total, n = np.zeros(len(self.languages)), 0
        for i in range(0, len(text or ""), SLICE):
            buckets = subwords(text[i : i + SLICE])
            n += len(buckets)
            counts = np.bincount(buckets, minlength=len(self.scores))
            total += counts @ self.scores
        if not n:
            return UNDETERMINED, 0.0, True
        chances = _softmax((total / n + self.bias)[None] / self.temperature)[0]
        best = int(chances.argmax())
        return self.languages[best], float(chances[best]), bool(chances[best] < self.threshold)


def _softmax(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def _histogram(texts: list[str]) -> np.ndarray:
    rows = np.zeros((len(texts), 1 << BUCKET_BITS), dtype=np.float32)
    for row, text in zip(rows, texts):
        buckets = subwords(text)
        if len(buckets):
            row += np.bincount(buckets, minlength=len(row)).astype(np.float32) / len(buckets)
    return rows


def train(
    texts: list[str],
    labels: list[str],
    dim: int = 16,
    epochs: int = 6,
    rate: float = 20.0,
    batch: int = 64,
    rejected_share: float = 0.0005,
    seed: int = 1,
) -> LanguageModel:
    """Train on whole texts and on a short passage of each; every fifth text only calibrates."""
    languages = sorted(set(labels))
    target = np.searchsorted(languages, labels)
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(texts))
    calibrate, learn = order[::5], order[np.arange(len(order)) % 5 > 0]
    learn = learn if len(learn) else order

    def passage(text: str) -> str:
        length = int(rng.integers(10, 200))
        start = int(rng.integers(0, max(1, len(text) - length)))
        return text[start : start + length]

    classes, width = len(languages), 1 << BUCKET_BITS
    embeddings = rng.normal(0, 0.1, (width, dim)).astype(np.float32)
    weights, bias = np.zeros((dim, classes), np.float32), np.zeros(classes, np.float32)
    weights += rng.normal(0, 0.1, weights.shape).astype(np.float32)
    examples = np.concatenate([learn, learn])
    steps = epochs * -(-len(examples) // batch)
    step = 0
    for _ in range(epochs):
        rng.shuffle(examples)
        for i in range(0, len(examples), batch):
            rows = examples[i : i + batch]
            whole = rng.random(len(rows)) < 0.5
            x = _histogram([texts[r] if w else passage(texts[r]) for r, w in zip(rows, whole)])
            hidden = x @ embeddings
            error = _softmax(hidden @ weights + bias)
            error[np.arange(len(rows)), target[rows]] -= 1
            error = (error / len(rows) * rate * (1 - step / steps)).astype(np.float32)
            back = x.T @ (error @ weights.T)
            weights -= 0.05 * (hidden.T @ error)
            bias -= 0.005 * error.sum(axis=0)
            embeddings -= back
            step += 1
    model = LanguageModel(languages, (embeddings @ weights).astype(np.float64), bias.astype(np.float64), 1.0, 0.0)
    if len(calibrate):
        logits = np.concatenate(
            [_histogram([texts[r] for r in calibrate[i : i + batch]]) @ model.scores for i in range(0, len(calibrate), batch)]
        )
        logits, truth = logits + model.bias, target[calibrate]
        at = np.arange(len(truth))
        options = np.geomspace(0.1, 10, 41)
        losses = [-np.log(_softmax(logits / t)[at, truth] + 1e-12).mean() for t in options]
        model.temperature = float(options[int(np.argmin(losses))])
        chances = _softmax(logits / model.temperature)
        right = chances[at, truth][chances.argmax(axis=1) == truth]
        if len(right):
            # Half way between a blind guess and the lowest scores of correct labels.
            model.threshold = (1 / classes + float(np.quantile(right, rejected_share))) / 2
    return model


def labelled_sample(documents: DataFrame, sample_rows: int, key: str = "doc_id") -> DataFrame:
    """About ``sample_rows`` rows of (text, lang), as many of each language where there are enough.

    Rows are chosen by a hash of ``key``, so the sample is the same in every run.
    """
    labelled = documents.where("lang is not null and text is not null")
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not counts:
        return labelled.select("text", "lang")
    share = F.lit(0.0)
    for lang, count in counts.items():
        share = F.when(F.col("lang") == lang, min(1.0, sample_rows / len(counts) / count)).otherwise(share)
    drawn = F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(1 << 30)) / float(1 << 30)
    return labelled.where(drawn < share).select("text", "lang")


def fit(documents: DataFrame, sample_rows: int = 3000, key: str = "doc_id") -> LanguageModel | None:
    """Train on a sample of ``documents`` with about ``sample_rows`` labelled texts; None without labels."""
    rows = labelled_sample(documents, sample_rows, key).collect()
    if not rows:
        return None
    rows.sort(key=lambda r: (r["lang"], r["text"]))
    return train([r["text"] for r in rows], [r["lang"] for r in rows])


def identify(rows: DataFrame, model: LanguageModel | None, text: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``score`` (0 to 1) and ``rejected`` from the whole text alone.

    Texts that are null or have no letter are ``und`` with score 0 and rejected, as is
    everything without a model.  Input columns with these names are replaced.
    """
    kept = [c for c in rows.columns if c not in ("lang_pred", "score", "rejected")]
    added = [F.lit("").alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(False).alias("rejected")]
    source = rows.select(*kept)
    schema = source.select("*", *added).schema
    at = kept.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.predict(t.as_py()) if model else (UNDETERMINED, 0.0, True) for t in batch.column(at)]
            new = [
                pa.array([f[0] for f in found], pa.string()),
                pa.array([f[1] for f in found], pa.float64()),
                pa.array([f[2] for f in found], pa.bool_()),
            ]
            yield pa.RecordBatch.from_arrays([*batch.columns, *new], [*kept, "lang_pred", "score", "rejected"])

    return source.mapInArrow(run, schema)


def held_out(key: Column) -> Column:
    """True for the fifth of all keys that never takes part in training."""
    return F.crc32(key.cast("string").cast("binary")) % 5 == 0
