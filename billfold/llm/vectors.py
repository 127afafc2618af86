"""Embeddings as Spark columns and numpy arrays."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(vector: str, size: int) -> Column:
    """Whether a vector has ``size`` finite components that are not all zero."""
    v = F.col(vector)
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(v) == size) & finite & F.exists(v, lambda x: x != 0), F.lit(False))


def dimension(df: DataFrame, vector: str) -> int:
    """The commonest number of components, the smaller one on a tie; 0 without vectors."""
    sizes = df.where(F.size(vector) > 0).groupBy(F.size(vector).alias("n")).count().orderBy(F.desc("count"), "n").first()
    return sizes["n"] if sizes else 0


def matrix(column: pa.ChunkedArray | pa.Array, size: int) -> np.ndarray:
    """Rows of equal length in double precision."""
    flat = pa.concat_arrays(column.chunks) if isinstance(column, pa.ChunkedArray) and column.num_chunks else column
    values = flat.flatten() if len(flat) else pa.array([], pa.float64())
    return values.to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)


def sample(df: DataFrame, vector: str, rows: int, size: int) -> np.ndarray:
    """At most ``rows`` vectors, chosen by a hash of their components."""
    found = df.select(vector).orderBy(F.xxhash64(vector)).limit(rows).toArrow()
    return matrix(found[vector], size)


def centres(points: np.ndarray, k: int, steps: int = 12) -> np.ndarray:
    """Cluster centres by Lloyd's algorithm, started from evenly spaced points."""
    found = points[np.linspace(0, len(points) - 1, min(k, len(points))).astype(int)].copy()
    for _ in range(steps):
        own = nearest(points, found)
        sizes = np.bincount(own, minlength=len(found))
        sums = np.stack([np.bincount(own, points[:, d], len(found)) for d in range(points.shape[1])], axis=1)
        found[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return found


def squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances of all rows of a to all rows of b."""
    return np.maximum((a * a).sum(axis=1)[:, None] - 2 * a @ b.T + (b * b).sum(axis=1), 0)


def nearest(points: np.ndarray, found: np.ndarray) -> np.ndarray:
    return np.concatenate([np.empty(0, np.int64), *(squares(points[a : a + 4096], found).argmin(axis=1) for a in range(0, len(points), 4096))])
