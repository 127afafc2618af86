"""Pack documents into batches of similar length, with as little padding as possible.

Documents are cut into length buckets whose bounds dynamic programming chooses over the
histogram of all lengths: no other choice of as many bounds pads less.  Within a bucket,
documents form batches that hold at most a budget of tokens, padding included.  A document longer than
the budget is a batch of its own; nothing is cut or dropped.

A bucket may hold most of a corpus, so its documents are dealt into shards of a few batches
each; the last batch of a shard may be partly filled.  NULL and empty texts have no tokens
and go to the first bucket.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from billfold.llm.byte_pairs import SPLIT, VOCABULARY, tokenizer_folder
from billfold.operators.graph import ensure_checkpoint_dir

#: Tokens of a batch, number of length buckets, and batches dealt to one shard.
BUDGET, BUCKETS, SHARD_BATCHES = 16_384, 24, 8


def token_count(folder: str, text: str = "text") -> Column:
    """Tokens of a text under the byte-level vocabulary in ``folder``."""
    made: list[tiktoken.Encoding] = []

    @F.arrow_udf(LongType())
    def count(texts: pa.Array) -> pa.Array:
        if not made:
            with open(os.path.join(folder, VOCABULARY), "rb") as lines:
                ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
            made.append(tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}))
        return pa.array([len(made[0].encode_ordinary(t or "")) for t in texts.to_pylist()], pa.int64())

    return count(text)


def length_bounds(lengths: np.ndarray, counts: np.ndarray, totals: np.ndarray, buckets: int) -> list[int]:
    """Upper bounds of the length buckets that pad least.

    ``lengths`` ascend and are the candidates; each stands for ``counts`` documents with
    ``totals`` tokens that are not longer than it, but longer than the one before.
    """
    if not len(lengths):
        return []
    n, tokens = np.append(0, np.cumsum(counts)), np.append(0, np.cumsum(totals))
    least = np.full(len(n), np.inf)
    least[0] = 0
    cuts = []
    for _ in range(min(buckets, len(lengths))):
        # A longer last candidate never moves the best cut down: each half of the candidates needs but its part of the cuts.
        new, cut = np.zeros(len(n)), np.zeros(len(n), dtype=np.int64)
        open_ = [(1, len(lengths), 0, len(lengths))]
        while open_:
            low, high, first, last = open_.pop()
            j = (low + high) // 2
            part = slice(first, min(last, j - 1) + 1)
            # Padding if the last bucket holds the candidates from each cut to j - 1.
            pads = least[part] + lengths[j - 1] * (n[j] - n[part]) - (tokens[j] - tokens[part])
            best = int(pads.argmin())
            new[j], cut[j] = pads[best], first + best
            open_ += [(low, j - 1, first, first + best)] * (low < j) + [(j + 1, high, first + best, last)] * (j < high)
        cuts.append(cut)
        least = new
    at, bounds = len(lengths), []
    for cut in reversed(cuts):
        if at:
            bounds.append(int(lengths[at - 1]))
            at = int(cut[at])
    return bounds[::-1]


def pack(docs: DataFrame, tokens: str, budget: int = BUDGET, buckets: int = BUCKETS) -> DataFrame:
    """``docs`` with ``bucket_tokens``, ``batch_id`` and ``batch_row`` by the lengths in ``tokens``.

    A batch's rows are padded to ``bucket_tokens``.  The columns of ``docs`` must not have these names.
    """
    n = F.col(tokens)
    # One row for each length that occurs: their number depends on the longest text, not on the corpus.
    rows = sorted((max(r["n"], 1), r["c"], r["n"] * r["c"]) for r in docs.groupBy(n.alias("n")).agg(F.count("*").alias("c")).collect())
    lengths, counts, totals = np.array(rows, dtype=np.int64).reshape(-1, 3).T
    bounds = length_bounds(lengths, counts, totals, buckets)
    bucket, shards = F.lit(None).cast("bigint"), F.lit(1).cast("bigint")
    for low, high in reversed(list(zip([0, *bounds], bounds, strict=False))):
        members = int(counts[(lengths > low) & (lengths <= high)].sum())
        fits = n <= high
        bucket = F.when(fits, high).otherwise(bucket)
        shards = F.when(fits, -(-members // (max(1, budget // high) * SHARD_BATCHES))).otherwise(shards)
    dealt = docs.select("*", bucket.cast("bigint").alias("bucket_tokens"), F.pmod(F.xxhash64("place"), shards).alias("shard"))
    row = F.row_number().over(Window.partitionBy("bucket_tokens", "shard").orderBy("place")) - 1
    size = F.greatest(F.lit(1), F.floor(F.lit(budget) / F.col("bucket_tokens")))
    batch = F.concat_ws("-", "bucket_tokens", "shard", F.floor(F.col("row") / size))
    return dealt.withColumn("row", row).select(*(c for c in docs.columns if c != "place"), "bucket_tokens", batch.alias("batch_id"), (F.col("row") % size).alias("batch_row"))


def pack_documents(docs: DataFrame, folder: str | None = None, keep: Iterable[str] = ()) -> DataFrame:
    """Per document its id, the columns to ``keep``, its tokens, and place in a batch."""
    ensure_checkpoint_dir(docs.sparkSession)
    counted = docs.select("doc_id", *keep, token_count(folder or tokenizer_folder()).alias("n_tokens"), F.monotonically_increasing_id().alias("place"))
    return pack(counted.checkpoint(), "n_tokens")


def packed_batches(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place in token-budget batches of similar length."""
    return pack_documents(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text"))
