"""Toxicity of whole texts by a bidirectional gated recurrent network with attention.

A word comes in as the sum of two vectors: one for the word and one for the runs of
characters in it, so unseen forms of known insults still count.  Two gated recurrent
layers read each window of words forwards and backwards, and attention picks the words
that decide its score.  Windows overlap by half and cover the whole text; a last layer
makes one score from their mean, their largest and the text's length.

Everything is trained here with numpy on a bounded sample of labelled texts.  Scoring runs
in tasks, many windows at a time.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS, DIM, HIDDEN = 15, 16, 8
#: Words in a window, and from one window's start to the next.
WINDOW, STEP = 64, 32
#: Lengths in bytes of the character runs of a word, its two ends included.
RUNS = (3, 5)
#: Bytes of a long word that its own vector depends on.
LONGEST = 24
#: Bytes of text scored at a time, and windows that go through the network together.
CHUNK, BLOCK = 2 << 20, 2048
#: ASCII letters as lower case; digits, signs and white space part words.
TABLE = bytes((c | 32) if 65 <= c <= 90 else c if 97 <= c <= 122 or c > 127 else 32 for c in range(256))


def split_words(texts: list[bytes]) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The words of all ``texts`` in order, and how many each text has."""
    data = np.frombuffer(b" ".join(texts).translate(TABLE), np.uint8)
    inside = data != 32
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    start, size = edges[::2], edges[1::2] - edges[::2]
    offsets = np.concatenate([[0], np.cumsum(size)]).astype(np.int32)
    words = pa.Array.from_buffers(pa.binary(), len(size), [None, pa.py_buffer(offsets), pa.py_buffer(data[inside])])
    ends = np.cumsum([len(t) + 1 for t in texts])
    return words.dictionary_encode(), np.diff(np.searchsorted(start, ends), prepend=0)


def word_features(words: pa.Array) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Per length of words: which words have it, the bucket of each and the buckets of its character runs."""
    ends = np.cumsum(pc.binary_length(words).to_numpy().astype(np.int64) + 2)
    data = np.frombuffer(b"".join(b"\x01%b\x02" % w for w in words.to_pylist()), np.uint8)
    sizes, out = np.diff(ends, prepend=0), []
    for size in np.unique(sizes):
        mine = np.flatnonzero(sizes == size)
        letters = data[(ends[mine] - size)[:, None] + np.arange(size)].astype(np.uint32)
        state, runs = np.zeros_like(letters), []
        for n in range(1, int(size) + 1):
            state = (state[:, : size - n + 1] + letters[:, n - 1 :] + np.uint32(n)) * np.uint32(2654435761)
            state ^= state >> np.uint32(15)
            if n in RUNS:
                runs.append(state >> np.uint32(32 - BITS))
            if n == LONGEST:
                break
        out.append((mine, state[:, 0] >> np.uint32(32 - BITS), np.concatenate(runs, axis=1)))
    return out


def word_vectors(net: dict[str, np.ndarray], features: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> np.ndarray:
    """A vector per word, and zeros in the last place, for places without a word."""
    out = np.zeros((sum(len(f[0]) for f in features) + 1, DIM), np.float32)
    for mine, whole, runs in features:
        for at in range(0, len(mine), 4096):
            some = slice(at, at + 4096)
            out[mine[some]] = net["words"][whole[some]] + net["runs"][runs[some]].sum(axis=1) / np.sqrt(np.float32(runs.shape[1]))
    return out


def windows(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the words of every window (-1: beyond the text), and the text each window is of."""
    number = np.where(counts > 0, np.maximum(1, -(-(counts - STEP) // STEP)), 0)
    text = np.repeat(np.arange(len(counts)), number)
    nth = np.arange(len(text)) - np.repeat(np.cumsum(number) - number, number)
    at = (nth * STEP)[:, None] + np.arange(WINDOW)
    begin = np.cumsum(counts) - counts
    return np.where(at < counts[text][:, None], at + begin[text][:, None], -1), text


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return np.tanh(x * np.float32(0.5)) * np.float32(0.5) + np.float32(0.5)


def _read(known: np.ndarray, code: np.ndarray, recurrent: np.ndarray, keep: bool) -> tuple[np.ndarray, list]:
    """Run the gated layer over word numbers ``code`` (places, windows); states per place, and what training needs.

    ``known`` holds each word's part of the gates.
    """
    states, trace = np.zeros((*code.shape, HIDDEN), np.float32), []
    state = np.zeros_like(states[0])
    for t, words in enumerate(code):
        given, past = known[words], state @ recurrent
        gates = _sigmoid(given[:, : 2 * HIDDEN] + past[:, : 2 * HIDDEN])
        hold, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
        new = np.tanh(given[:, 2 * HIDDEN :] + reset * past[:, 2 * HIDDEN :])
        if keep:
            trace.append((state, hold, reset, new, past[:, 2 * HIDDEN :]))
        state = new + hold * (state - new)
        states[t] = state
    return states, trace


def _read_back(d_states: np.ndarray, trace: list, recurrent: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of the inputs and of the recurrent weights."""
    d_inputs, d_recurrent = np.zeros((*d_states.shape[:2], 3 * HIDDEN), np.float32), np.zeros_like(recurrent)
    d_state = np.zeros_like(d_states[0])
    for t in range(len(trace) - 1, -1, -1):
        state, hold, reset, new, past = trace[t]
        d_state = d_state + d_states[t]
        d_new = d_state * (1 - hold) * (1 - new * new)
        d_hold = d_state * (state - new) * hold * (1 - hold)
        d_reset = d_new * past * reset * (1 - reset)
        d_inputs[t] = np.concatenate([d_hold, d_reset, d_new], axis=1)
        d_past = np.concatenate([d_hold, d_reset, d_new * reset], axis=1)
        d_recurrent += state.T @ d_past
        d_state = d_state * hold + d_past @ recurrent.T
    return d_inputs, d_recurrent


def _forward(net: dict, vectors: np.ndarray, code: np.ndarray, keep: bool = False) -> tuple[np.ndarray, tuple]:
    """Score (before the sigmoid) of each window of word numbers ``code``; -1 is no word."""
    there = (code >= 0).T
    gates = []
    for way in ("ahead", "back"):
        known = vectors @ net[f"{way}_in"] + net[f"{way}_bias"]
        # Without a word the state is held as it is.
        known[-1] = np.repeat(np.float32([30, 0, 0]), HIDDEN)
        gates.append(known)
    ahead, ahead_trace = _read(gates[0], code.T, net["ahead"], keep)
    back, back_trace = _read(gates[1], code.T[::-1], net["back"], keep)
    states = np.concatenate([ahead, back[::-1]], axis=2)
    notice = np.where(there, states @ net["notice"], -1e9)
    weight = np.exp(notice - notice.max(axis=0))
    weight /= weight.sum(axis=0)
    pooled = np.einsum("tb,tbh->bh", weight, states)
    return pooled @ net["out"] + net["out_bias"], (states, weight, pooled, ahead_trace, back_trace)


def _gradients(net: dict, vectors: np.ndarray, code: np.ndarray, label: np.ndarray) -> tuple[dict, np.ndarray]:
    """Gradients of the log loss for the network's weights and for the word vectors."""
    score, (states, weight, pooled, ahead_trace, back_trace) = _forward(net, vectors, code, keep=True)
    error = ((_sigmoid(score) - label) / len(label)).astype(np.float32)
    grad = {"out": pooled.T @ error, "out_bias": error.sum(keepdims=True)}
    d_pooled = error[:, None] * net["out"]
    d_weight = np.einsum("tbh,bh->tb", states, d_pooled)
    d_notice = weight * (d_weight - (weight * d_weight).sum(axis=0))
    grad["notice"] = np.einsum("tb,tbh->h", d_notice, states)
    d_states = weight[:, :, None] * d_pooled + d_notice[:, :, None] * net["notice"]
    d_vectors = np.zeros_like(vectors)
    for way, part, trace, order in (
        ("ahead", d_states[:, :, :HIDDEN], ahead_trace, code.T),
        ("back", d_states[::-1, :, HIDDEN:], back_trace, code.T[::-1]),
    ):
        d_inputs, grad[way] = _read_back(part, trace, net[way])
        known = order >= 0
        d_known, words = d_inputs[known], order[known]
        grad[f"{way}_bias"] = d_known.sum(axis=0)
        # Sum over the places of each word first: there are fewer words than places.
        by_word = np.argsort(words, kind="stable")
        starts = np.flatnonzero(np.diff(words[by_word], prepend=-1))
        summed, distinct = np.add.reduceat(d_known[by_word], starts), words[by_word][starts]
        grad[f"{way}_in"] = vectors[distinct].T @ summed
        d_vectors[distinct] += summed @ net[f"{way}_in"].T
    return grad, d_vectors


def _by_bucket(at: np.ndarray, slopes: np.ndarray) -> np.ndarray:
    """Sum of the slopes that belong to each bucket."""
    return np.stack([np.bincount(at, s, 1 << BITS) for s in slopes.T], axis=1).astype(np.float32)


@dataclass
class ToxicityModel:
    """The trained network, the last layer's weights, and the share of toxic texts, which empty ones get."""

    net: dict[str, np.ndarray]
    last: np.ndarray
    share: float

    def summaries(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """What the last layer reads of each text, and which texts have words."""
        words, counts = split_words(texts)
        vectors = word_vectors(self.net, word_features(words.dictionary))
        code = np.append(words.indices.to_numpy(), -1)
        place, text = windows(counts)
        score = np.concatenate(
            [_forward(self.net, vectors, code[place[i : i + BLOCK]])[0] for i in range(0, len(place), BLOCK)] or [np.zeros(0)]
        )
        some = counts > 0
        number = np.maximum(1, np.bincount(text, minlength=len(texts)))
        mean = np.bincount(text, _sigmoid(score), len(texts)) / number
        highest = np.full(len(texts), -30.0)
        np.maximum.at(highest, text, np.clip(score, -30, 30))
        mean = np.clip(mean, 1e-6, 1 - 1e-6)
        return np.column_stack([np.ones(len(texts)), np.log(mean / (1 - mean)), highest, np.log1p(counts)]), some

    def score(self, texts: list[bytes]) -> np.ndarray:
        """Chance that each text is toxic."""
        found, some = self.summaries(texts)
        return np.where(some, _sigmoid(found @ self.last), self.share)


def _last_layer(found: np.ndarray, label: np.ndarray, share: float) -> np.ndarray:
    """Logistic regression by Newton's method; both labels weigh as in the whole table."""
    weight = np.where(label > 0, share / max(label.mean(), 1e-9), (1 - share) / max(1 - label.mean(), 1e-9))
    last = np.zeros(found.shape[1])
    for _ in range(25):
        chance = _sigmoid(found @ last)
        slope = found.T @ (weight * (label - chance)) - 0.5 * last
        curve = (found * (weight * chance * (1 - chance))[:, None]).T @ found + 0.5 * np.eye(len(last))
        last = last + np.clip(np.linalg.solve(curve, slope), -2, 2)
    return last


def train(
    texts: list[bytes], labels: list[int], share: float, steps: int = 250, batch: int = 128, rate: float = 0.08, seed: int = 3
) -> ToxicityModel:
    """Train on windows drawn from ``texts``, as many of toxic as of other texts; every fifth text trains the last layer only."""
    rng = np.random.default_rng(seed)
    width = 1 << BITS
    net = {"words": (width, DIM), "runs": (width, DIM), "notice": (2 * HIDDEN,), "out": (2 * HIDDEN,), "out_bias": (1,)}
    for way in ("ahead", "back"):
        net |= {f"{way}_in": (DIM, 3 * HIDDEN), way: (HIDDEN, 3 * HIDDEN), f"{way}_bias": (3 * HIDDEN,)}
    net = {k: rng.normal(0, 0.02 if k in ("words", "runs") else 0.3, s).astype(np.float32) for k, s in net.items()}
    usual = np.clip(share, 0.01, 0.99)
    model = ToxicityModel(net, np.array([np.log(usual / (1 - usual)), 0.0, 0.0, 0.0]), share)
    label = np.array(labels)
    if len(set(labels)) < 2:
        return model
    words, counts = split_words(texts)
    code = np.append(words.indices.to_numpy(), -1)
    place, text = windows(counts)
    learn = np.arange(len(texts)) % 5 > 0
    pools = [np.flatnonzero(learn[text] & (label[text] == y)) for y in (0, 1)]
    if min(map(len, pools)) == 0:
        return model
    # A long text has many windows; each text is as likely to be drawn.
    odds = [1 / np.bincount(text)[text[p]] for p in pools]
    odds = [o / o.sum() for o in odds]
    squares = {k: np.full_like(v, 1e-6) for k, v in net.items()}
    features = word_features(words.dictionary)
    for _ in range(steps):
        drawn = np.concatenate([rng.choice(p, batch // 2, p=o) for p, o in zip(pools, odds)])
        used, local = np.unique(code[place[drawn]], return_inverse=True)
        local = local.reshape(len(drawn), WINDOW) - (used[0] < 0)
        number = np.full(len(words.dictionary), -1)
        number[used[used >= 0]] = np.arange((used >= 0).sum())
        mine = [(number[at][here], whole[here], runs[here]) for at, whole, runs in features if len(here := np.flatnonzero(number[at] >= 0))]
        vectors = word_vectors(net, mine)
        grad, d_vectors = _gradients(net, vectors, local, label[text[drawn]])
        at = np.concatenate([whole for _, whole, _ in mine])
        grad["words"] = _by_bucket(at, d_vectors[np.concatenate([n for n, _, _ in mine])])
        at = np.concatenate([runs.ravel() for _, _, runs in mine])
        slopes = [np.repeat(d_vectors[n] / np.sqrt(runs.shape[1]), runs.shape[1], axis=0) for n, _, runs in mine]
        grad["runs"] = _by_bucket(at, np.concatenate(slopes))
        for name, slope in grad.items():
            squares[name] += slope * slope
            net[name] -= rate * slope / np.sqrt(squares[name])
    found, some = model.summaries(texts)
    held = some & ~learn if len(set(label[some & ~learn])) == 2 else some
    model.last = _last_layer(found[held], label[held], share)
    return model


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, sample_rows: int, key: str = "doc_id") -> tuple[DataFrame, float]:
    """About ``sample_rows`` rows of (text, label), half of them with label 1 if there are enough, and the share of label 1.

    Rows are chosen by a hash of ``key``, so the sample is the same in every run.
    """
    known = labels.where(f"{label} in (0, 1)").select(key, F.col(label).cast("int").alias("label"))
    counts = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    chance = F.lit(0.0)
    for value, count in counts.items():
        chance = F.when(F.col("label") == value, min(1.0, sample_rows / 2 / count)).otherwise(chance)
    drawn = F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(1 << 30)) / float(1 << 30)
    # About ``sample_rows`` small rows, however many labels there are, so texts need no shuffle.
    chosen = F.broadcast(known.where(drawn < chance))
    rows = documents.where("text is not null").join(chosen, key).select("text", "label")
    return rows, counts.get(1, 0) / max(1, sum(counts.values()))


def fit(documents: DataFrame, labels: DataFrame, label: str = "toxic", sample_rows: int = 4000, key: str = "doc_id") -> ToxicityModel:
    """Train on about ``sample_rows`` labelled texts, in one task.

    Without texts of both labels every text gets a score near the share of label 1.
    """
    rows, share = labelled_sample(documents, labels, label, sample_rows, key)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = sorted((t.encode(), y) for b in batches for t, y in zip(*[c.to_pylist() for c in b.columns]))
        model = train([t for t, _ in found], [y for _, y in found], share)
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(model)], pa.binary())], names=["model"])

    trained = rows.repartition(1).mapInArrow(run, "model binary").first()
    # Spark starts no task if it knows that there are no rows.
    return pickle.loads(trained["model"]) if trained else train([], [], share)


def score_texts(rows: DataFrame, model: ToxicityModel, text: str = "text", out: str = "score") -> DataFrame:
    """``rows`` with ``out``, the chance from 0 to 1 that the whole text is toxic.

    Null texts and texts without a letter get the share of toxic texts among the labelled
    ones.  A column named ``out`` is replaced, other columns stay.
    """
    kept = [c for c in rows.columns if c.lower() != out.lower()]
    source = rows.select(*kept)
    at = kept.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores, held, size = [np.zeros(0)], [], 0
            for value in batch.column(at).cast(pa.binary()):
                held.append(value.as_py() or b"")
                size += len(held[-1])
                if size >= CHUNK:
                    scores.append(model.score(held))
                    held, size = [], 0
            if held:
                scores.append(model.score(held))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.concatenate(scores))], names=[*kept, out])

    return source.mapInArrow(run, source.withColumn(out, F.lit(0.0)).schema)
