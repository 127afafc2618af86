"""Find the nearest embeddings by inner product, along several Hilbert curves.

Vectors are projected to a few random directions, and a Hilbert curve through that space gives each
a key; every curve uses other directions and a shifted grid.  Spark partitions the
vectors by ranges of the key.  Queries that lie next to each other on a curve form a block, and the vectors of
its ranges and of those around stream past it, while each query keeps the best.  So a curve returns one
list a query, however many vectors it sees.  The lists of all curves merge.

How many ranges a query needs depends on the data.  Exact answers for a few queries
tell how far their neighbours lie along the curves, and the window is set so that it holds
``RECALL`` of them.  On vectors without any structure that is a large part of the table.

Equal vectors are stored and searched once.  Of several vectors with one id the least counts.  Vectors that are
NULL, zero, of unusual length or with NULL or non-finite components take no part, nor do rows without an id.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from billfold.llm.vectors import dimension, matrix, sample, usable
from billfold.operators.graph import ensure_checkpoint_dir
from billfold.operators.skew import salted_join

#: Curves, directions of each, bits for a direction, and vectors in a range of keys.
CURVES, DIRECTIONS, BITS, RANGE_ROWS = 4, 8, 4, 2_048
#: Vectors that the grid is fitted on, queries that set the window, and the share of neighbours it must hold.
SAMPLE, TRIALS, RECALL = 20_000, 100, 0.97
#: Queries in a block, on average.
BLOCK_QUERIES = 1_024


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Positions of grid cells on the Hilbert curve through their space."""
    x = cells.astype(np.int64).T.copy()
    bit = 1 << (bits - 1)
    while bit > 1:
        low = bit - 1
        for axis in x:
            inside = (axis & bit) > 0
            swapped = np.where(inside, 0, (x[0] ^ axis) & low)
            x[0] ^= np.where(inside, low, swapped)
            axis ^= swapped
        bit >>= 1
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    turn = np.zeros(x.shape[1], dtype=np.int64)
    for b in range(bits - 1, 0, -1):
        turn ^= np.where(x[-1] & (1 << b), (1 << b) - 1, 0)
    x ^= turn
    key = np.zeros(x.shape[1], dtype=np.int64)
    for b in range(bits - 1, -1, -1):
        for axis in x:
            key = key << 1 | (axis >> b & 1)
    return key


class Best:
    """The k best ids of each query so far, by score and then by id."""

    def __init__(self, names: np.ndarray, queries: np.ndarray, k: int):
        self.names, self.queries, self.k = names, queries, k
        self.lists: list[list[tuple[float, int]]] = [[] for _ in names]

    def see(self, vectors: np.ndarray, ids: list[list[int]]) -> None:
        """Take in more vectors, each with its ids."""
        k = min(self.k, len(vectors))
        for a in range(0, len(self.queries), 256):
            part = self.queries[a : a + 256]
            scores = part @ vectors.T
            worst = [-x[-1][0] if len(x) == self.k else -np.inf for x in self.lists[a : a + 256]]
            # Rounding aside, nothing below both can enter a list; ties may, by their id.
            least = np.maximum(np.partition(scores, -k, axis=1)[:, -k], worst) - 1e-9
            for i in np.flatnonzero(scores.max(axis=1) >= least).tolist():
                near = np.flatnonzero(scores[i] >= least[i])
                exact = (part[i] * vectors[near]).sum(axis=1)
                found = [(-s, v) for s, m in zip(exact.tolist(), near.tolist(), strict=True) for v in ids[m]]
                self.lists[a + i] = sorted(self.lists[a + i] + found)[: self.k]

    def rows(self) -> pa.RecordBatch:
        lists = zip(self.names.tolist(), self.lists, strict=True)
        query, vec, score = zip((0, 0, 0.0), *((q, v, -s) for q, found in lists for s, v in found), strict=True)
        return pa.record_batch({"kind": pa.array(query[1:], pa.int64()), "vec_id": pa.array(vec[1:], pa.int64()), "score": pa.array(score[1:], pa.float64())})


SCORED = "kind bigint, vec_id bigint, score double"


def _lists(found: DataFrame, k: int) -> DataFrame:
    """One row per ``kind`` with its k best distinct ids, from a few lists of that length."""
    order = F.struct((-F.col("score")).alias("minus"), "vec_id")
    return found.distinct().groupBy("kind").agg(F.slice(F.array_sort(F.collect_list(order)), 1, k).alias("best"))


def nearest_vectors(df: DataFrame, asks: Column, k: int = 20, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of the k nearest rows of each row where ``asks`` holds."""
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    size = dimension(df, vector)
    rows = df.where(usable(vector, size) & F.col(vec_id).isNotNull()).select(
        F.col(vec_id).cast("bigint").alias("vec_id"), F.struct(F.col(vector).alias("vector"), F.coalesce(asks, F.lit(False)).alias("asks")).alias("r")
    ).groupBy("vec_id").agg(F.min("r").alias("r")).select("vec_id", "r.*").checkpoint()
    # One more than asked for, as a query is among its own neighbours.
    held = k + 1
    by_id = Window.partitionBy("vector").orderBy("vec_id")
    few = rows.withColumn("copy", F.row_number().over(by_id)).where(F.col("copy") <= held).select("vector", "vec_id", F.lit(False).alias("asks"))
    asked = rows.where("asks").select("vector", F.lit(None).cast("bigint").alias("vec_id"), "asks").distinct()
    kinds = few.unionByName(asked).groupBy("vector").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"), F.max("asks").alias("asks"))
    kinds = kinds.withColumn("kind", F.monotonically_increasing_id()).checkpoint()
    n, n_asks = kinds.agg(F.count(F.lit(1)), F.count_if("asks")).first()
    if not n_asks:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")

    random = np.random.default_rng(20)
    turns = [np.linalg.qr(random.normal(size=(size, size)))[0][:, : min(DIRECTIONS, size)] for _ in range(CURVES)]
    points = sample(kinds, "vector", SAMPLE, size)
    cells = 1 << BITS
    # Quantiles, shifted by another part of a cell on each curve.
    grids = [np.quantile(points @ t, (np.arange(1, cells) - c / CURVES) / cells, axis=0) for c, t in enumerate(turns)]

    def key(curve: int) -> Column:
        @F.arrow_udf(LongType())
        def keys(vectors: pa.Array) -> pa.Array:
            at = matrix(vectors, size) @ turns[curve]
            return pa.array(hilbert_keys(np.stack([np.searchsorted(g, x) for g, x in zip(grids[curve].T, at.T, strict=True)], axis=1), BITS))

        return keys("vector")

    ranges = ceil(n / RANGE_ROWS)
    placed = None
    for c in range(CURVES):
        one = kinds.withColumn("key", key(c)).repartitionByRange(ranges, "key", "kind")
        one = one.select(F.lit(c).alias("curve"), F.spark_partition_id().alias("range"), "kind", "asks", "vector", "ids")
        placed = one if placed is None else placed.unionByName(one.withColumn("range", F.spark_partition_id()))
    placed = placed.checkpoint()

    trials = kinds.where("asks").orderBy(F.xxhash64("kind"), "kind").limit(TRIALS).select("kind", "vector").toArrow()
    trial_names, trial_vectors = trials["kind"].to_numpy(), matrix(trials["vector"], size)

    def exact(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(trial_names, trial_vectors, held)
        for b in batches:
            best.see(matrix(b.column(0), size), b.column(1).to_pylist())
        yield best.rows()

    truth = _lists(kinds.select("vector", "ids").mapInArrow(exact, SCORED), held).select("kind", F.explode("best.vec_id").alias("vec_id"))
    there = placed.select("curve", F.col("range").alias("other"), F.explode("ids").alias("vec_id"))
    steps = truth.join(there, "vec_id").join(placed.select("kind", "curve", "range"), ["kind", "curve"])
    steps = steps.groupBy("kind", "vec_id").agg(F.min(F.abs(F.col("range") - F.col("other"))).alias("step"))
    window = int(steps.agg(F.coalesce(F.percentile("step", F.lit(RECALL)), F.lit(0.0))).first()[0] + 0.999)

    wide = max(1, round(BLOCK_QUERIES * ranges / n_asks))  # ranges whose queries form a block
    block = lambda r: F.floor(F.greatest(F.lit(0), F.least(F.lit(ranges - 1), r)) / wide).cast("int")
    queries = placed.where("asks").select("curve", block(F.col("range")).alias("block"), "kind", "vector", F.lit(None).cast("array<bigint>").alias("ids"))
    passing = placed.select(
        "curve", F.explode(F.sequence(block(F.col("range") - window), block(F.col("range") + window))).alias("block"),
        F.lit(None).cast("bigint").alias("kind"), "vector", "ids",
    )
    blocks = CURVES * ceil(ranges / wide)
    met = queries.unionByName(passing).repartition(blocks, "curve", "block").sortWithinPartitions("curve", "block", F.col("kind").isNull())

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Of each block first the queries come and then the vectors to compare them with."""
        own, asking, best = None, [], None
        for b in batches:
            at = np.stack([b.column(0).to_numpy(), b.column(1).to_numpy(), b.column(2).is_null().to_numpy(zero_copy_only=False)], axis=1)
            cuts = [0, *(np.flatnonzero((at[1:] != at[:-1]).any(axis=1)) + 1).tolist(), len(at)]
            for i, j in pairwise(cuts):
                if j == i:
                    continue
                part, here = b.slice(i, j - i), tuple(at[i, :2])
                if here != own:
                    if best:
                        yield best.rows()
                    own, asking, best = here, [], None
                if not at[i, 2]:
                    asking.append((part.column(2).to_numpy(), matrix(part.column(3), size)))
                elif asking:
                    best = best or Best(*(np.concatenate(x) for x in zip(*asking, strict=True)), held)
                    best.see(matrix(part.column(3), size), part.column(4).to_pylist())
        if best:
            yield best.rows()

    answers = _lists(met.mapInArrow(search, SCORED), held)
    named = salted_join(rows.where("asks").select(F.col("vec_id").alias("query_id"), "vector"), kinds.select("vector", "kind"), "vector")
    found = salted_join(named.select("query_id", "kind"), answers, "kind")
    others = F.slice(F.filter("best", lambda x: x["vec_id"] != F.col("query_id")), 1, k)
    ranked = found.select("query_id", F.posexplode(others).alias("place", "x"))
    return ranked.select("query_id", (F.col("place") + 1).alias("rank"), "x.vec_id", (-F.col("x.minus")).alias("score"))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    table = spark.read.parquet(f"{root}/embeddings.parquet")
    return nearest_vectors(table, F.col("vec_id") % 20 == 0)
