"""SentencePiece encoding by a single-pass Viterbi over an Aho-Corasick automaton.

The automaton reads a stretch of text once.  At each position it reports every piece
that ends there, the longest first and the others along its output links, and each one
relaxes the best score of the position by the score where the piece begins.  Pieces and
scores come from a SentencePiece model file.  A character that no piece covers becomes
its UTF-8 bytes, so decoding restores every text exactly.

Scores are log-probabilities whose sum is maximised, as in unigram models.  A file of
merge rules holds ranks instead; a piece of rank r then counts as having a probability
in proportion to 1 / (r + 1), as word frequencies do.  The ids are the best-scoring
pieces, which need not be those that the merges in order would leave.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable, Iterator
from functools import cached_property
from itertools import chain
from math import inf, log

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as model_pb2

#: How a model file writes the space.
SPACE = "▁"
#: Points below the worst piece for a character without a piece.
UNKNOWN_PENALTY = 10.0
#: Encoded words a worker remembers, and the longest of them.
REMEMBERED = 1 << 19
LONGEST_REMEMBERED = 64


class _Memory(dict):
    """Ids of words as bytes, worked out when first asked for; long words are not kept."""

    def __init__(self, encode: Callable[[str], list[int]]) -> None:
        self.encode = encode

    def __missing__(self, word: str) -> bytes:
        found = array("i", self.encode(word)).tobytes()
        if len(word) <= LONGEST_REMEMBERED:
            if len(self) >= REMEMBERED:
                self.clear()
            self[word] = found
        return found


class Pieces:
    """The pieces of one model file, with encoder and decoder."""

    def __init__(self, model: bytes) -> None:
        self.model = model

    def __getstate__(self) -> dict:
        return {"model": self.model}

    @classmethod
    def load(cls, path: str) -> Pieces:
        with open(path, "rb") as f:
            return cls(f.read())

    @cached_property
    def _parsed(self):
        parsed = model_pb2.ModelProto()
        parsed.ParseFromString(self.model)
        return parsed

    @cached_property
    def _text_of(self) -> list[bytes]:
        """The bytes each id stands for; control pieces stand for none."""
        kind = model_pb2.ModelProto.SentencePiece
        out = []
        for piece in self._parsed.pieces:
            if piece.type == kind.BYTE:
                out.append(bytes([int(piece.piece[3:5], 16)]))
            elif piece.type in (kind.CONTROL, kind.UNKNOWN):
                out.append(b"")
            else:
                out.append(piece.piece.replace(SPACE, " ").encode())
        return out

    @cached_property
    def _byte_ids(self) -> list[int]:
        kind = model_pb2.ModelProto.SentencePiece
        found = {int(p.piece[3:5], 16): i for i, p in enumerate(self._parsed.pieces) if p.type == kind.BYTE}
        if len(found) < 256:
            raise ValueError("the model needs a piece for every byte, to restore characters without a piece")
        return [found[b] for b in range(256)]

    def scores(self) -> dict[int, float]:
        """Log-probability by id of every piece that may stand for text."""
        kind = model_pb2.ModelProto.SentencePiece
        usable = {i: p for i, p in enumerate(self._parsed.pieces) if p.piece and p.type in (kind.NORMAL, kind.USER_DEFINED)}
        if self._parsed.trainer_spec.model_type == model_pb2.TrainerSpec.BPE:
            ranked = sorted(usable, key=lambda i: -usable[i].score)
            total = log(sum(1 / (r + 1) for r in range(len(ranked))))
            return {i: -log(r + 1) - total for r, i in enumerate(ranked)}
        most = max((p.score for p in usable.values() if p.type == kind.NORMAL), default=0.0)
        return {i: p.score if p.type == kind.NORMAL else len(p.piece) * most - 0.1 for i, p in usable.items()}

    @cached_property
    def _automaton(self):
        scores = self.scores()
        self._unknown = min(scores.values(), default=0.0) - UNKNOWN_PENALTY
        automaton = ahocorasick.Automaton()
        for i, score in scores.items():
            text = self._parsed.pieces[i].piece.replace(SPACE, " ")
            automaton.add_word(text, (1 - len(text), score, (len(text), i)))
        self._single = {text for text in automaton if len(text) == 1}
        self._joined = any(" " in text.lstrip(" ") for text in automaton)
        automaton.make_automaton()
        return automaton

    def _best_with_unknown(self, text: str, best: list[float], back: list) -> None:
        """The same pass for texts in which some characters have no piece of their own.

        Those may be crossed alone at a penalty, once all pieces that end before them are known.
        """
        done, single, unknown = 0, self._single, self._unknown
        for end, found in chain(self._automaton.iter(text), [(len(text), None)]):
            while done < end:
                done += 1
                if text[done - 1] not in single and best[done - 1] + unknown > best[done]:
                    best[done], back[done] = best[done - 1] + unknown, None
            if found:
                before, score, step = found
                score += best[end + before]
                if score > best[end + 1]:
                    best[end + 1], back[end + 1] = score, step

    def _best(self, text: str) -> list[int]:
        """Ids of the best-scoring pieces that spell ``text``."""
        automaton = self._automaton
        size = len(text)
        best = [0.0] + [-inf] * size
        back: list = [None] * (size + 1)
        if self._single.issuperset(text):
            for end, (before, score, step) in automaton.iter(text):
                score += best[end + before]
                end += 1
                if score > best[end]:
                    best[end] = score
                    back[end] = step
        else:
            self._best_with_unknown(text, best, back)
        ids: list[int] = []
        at = size
        while at:
            if back[at] is None:
                at -= 1
                ids.extend(self._byte_ids[b] for b in reversed(text[at].encode()))
            else:
                length, i = back[at]
                ids.append(i)
                at -= length
        ids.reverse()
        return ids

    @cached_property
    def _memory(self) -> _Memory:
        return _Memory(self._best)

    def encode(self, text: str) -> np.ndarray:
        """Piece ids of the text; a space is put before it, as these models expect."""
        if not text:
            return np.empty(0, np.int32)
        self._automaton
        if self._joined:
            return np.array(self._best(" " + text), np.int32)
        # No piece goes on after a space, so words can be encoded one by one.
        if "  " in text or text[0] == " ":
            words = re.findall(" +[^ ]*", " " + text)
        else:
            words = (" " + text.replace(" ", "\0 ")).split("\0") if "\0" not in text else re.findall(" [^ ]*", " " + text)
        return np.frombuffer(b"".join(map(self._memory.__getitem__, words)), np.int32)

    def decode(self, ids: list[int]) -> str:
        """The text that the ids spell, without the space put before it."""
        return b"".join(map(self._text_of.__getitem__, ids))[1:].decode()


def model_path(path: str | None = None) -> str:
    """``path``, or the model in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _rewrite(rows: DataFrame, column: str, new: str, schema_type: str, work) -> DataFrame:
    kept = [c for c in rows.columns if c != new]
    source = rows.select(*kept)
    schema = source.withColumn(new, F.lit(None).cast(schema_type)).schema
    at = kept.index(column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, 256):
                part = batch.slice(i, 256)
                yield pa.RecordBatch.from_arrays([*part.columns, work(part.column(at))], [*kept, new])

    return source.mapInArrow(run, schema)


def encode_texts(rows: DataFrame, pieces: Pieces, text: str = "text") -> DataFrame:
    """Add ``piece_ids``, the ids of the whole text; null for a null text, empty for an empty one.

    An input column named ``piece_ids`` is replaced.
    """

    def work(column: pa.Array) -> pa.Array:
        offsets, parts, null = [0], [], []
        for value in column:
            value = value.as_py()
            ids = pieces.encode(value or "")
            parts.append(ids)
            offsets.append(offsets[-1] + len(ids))
            null.append(value is None)
        whole = np.concatenate(parts) if parts else np.empty(0, np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(whole), mask=pa.array(null, pa.bool_()))

    return _rewrite(rows, text, "piece_ids", "array<int>", work)


def decode_texts(rows: DataFrame, pieces: Pieces, ids: str = "piece_ids") -> DataFrame:
    """Add ``decoded``, the text that the ids spell; null for null ids."""

    def work(column: pa.Array) -> pa.Array:
        lists = (v.values.to_numpy().tolist() if v.is_valid else None for v in column)
        return pa.array([None if v is None else pieces.decode(v) for v in lists], pa.string())

    return _rewrite(rows, ids, "decoded", "string", work)
