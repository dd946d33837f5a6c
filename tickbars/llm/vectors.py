"""Helpers for tables of embeddings: which vectors count, samples, Arrow lists as matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(vector: Column) -> Column:
    """True unless the vector is null, all zero, or holds a null or non-finite component."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def common_length(vectors: DataFrame) -> int:
    """The length most of the usable vectors in column ``vector`` have; 0 without any."""
    lengths = vectors.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").limit(1).collect()
    return lengths[0]["n"] if lengths else 0


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Lists of equal length as the rows of a matrix of doubles."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if isinstance(column, pa.ChunkedArray):
        column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], column.type)
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1) if len(column) else flat.reshape(0, 0)


def unit(rows: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1; large components do not overflow."""
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt(np.einsum("ij,ij->i", rows, rows))[:, None]


def sample_vectors(vectors: DataFrame, key: str, vector: str, rows: int) -> tuple[np.ndarray, int]:
    """About ``rows`` vectors chosen by a hash of ``key``, and the number of all vectors."""
    count = vectors.count()
    if not count:
        return np.empty((0, 0)), 0
    share = min(1.0, rows / count)
    drawn = F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(1 << 30)) / float(1 << 30)
    table = vectors.where(drawn < share).select(key, vector).toArrow()
    if not table.num_rows:
        table = vectors.select(key, vector).limit(1).toArrow()
    order = np.argsort(table.column(0).to_numpy(), kind="stable")
    return matrix(table.column(1))[order], count
