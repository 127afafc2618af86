"""Audit how document filters interact: what each removes, in every order they can run in.

A filter is a condition under which a document fails.  What filters leave of a corpus depends only on
which of them have run, not on their order, so one table answers all orders:

1. Spark counts the documents of each part of the corpus by the set of filters that they fail.
2. Each part's few counts are walked through in Gray code, which turns one filter on or off at a time.
   Every set of failures keeps a counter of its active filters; where one leaves or
   reaches zero, its documents leave or join the survivors.  The survivors of every subset are stored.
3. A step of an order is the difference of two stored subsets.

Copies: of all rows with equal texts the one with the least id stays and the others fail ``COPY``; of rows
that share that id too, one stays.  NULL ids come before all others.  NULL texts count as empty, and a NULL part as ''.
"""

from __future__ import annotations

from collections.abc import Iterable
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from billfold.llm.storage import stored

#: Words are runs of characters other than these.
SPACE = r"[\x20\x09-\x0D]+"
#: Filters by their letter: too short, repetitive, shouting, full of symbols, and a copy of another document.
SHORT, REPETITIVE, SHOUTING, SYMBOLS, COPY = "ABCDE"
MIN_WORDS, MIN_DISTINCT, MAX_CAPITALS = 100, 80, 10

AUDIT = (
    "part string, filter_order string, step int, kept bigint, removed bigint, redundant bigint, "
    "unique_fails bigint, good_lost bigint, toxic_lost bigint, shapley bigint"
)
MEASURES = ["documents", "good", "toxic"]


def text_failures(text: Column | str = "text") -> dict[str, Column]:
    """The conditions under which a text fails the filters that need nothing but the text."""
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    words = F.array_remove(F.split(text, SPACE), "")
    capitals = F.length(text) - F.length(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    return {
        SHORT: F.size(words) < MIN_WORDS,
        REPETITIVE: 100 * F.size(F.array_distinct(words)) < MIN_DISTINCT * F.size(words),
        SHOUTING: 100 * capitals > MAX_CAPITALS * F.length(text),
        SYMBOLS: text.rlike(r"[#$%&*|]"),
    }


def failure_counts(docs: DataFrame, labels: DataFrame, part: Column | str = "lang") -> DataFrame:
    """Documents by ``part`` and ``failed``, the sorted letters of the filters that they fail.

    Equal texts fail the same filters but for ``COPY``.  So copies need no join: the first
    document of each text moves from the sets with that letter to those without.
    """
    part = F.col(part) if isinstance(part, str) else part
    failed = F.concat(*[F.when(c, letter).otherwise("") for letter, c in text_failures().items()])
    label = labels.groupBy("doc_id").agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic")
    )
    own = docs.select(
        F.col("doc_id"), F.coalesce(part.cast("string"), F.lit("")).alias("part"), failed.alias("failed"),
        F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("name"),
    )
    known = stored(own.join(label, "doc_id", "left").na.fill(0, ["good", "toxic"]))
    first = known.groupBy("name").agg(F.min(F.struct("doc_id", "part", "failed", "good", "toxic")).alias("f")).select("f.*")
    copy = F.concat("failed", F.lit(COPY)).alias("failed")

    def counted(rows: DataFrame, failed: Column | str, sign: int) -> DataFrame:
        sums = [F.sum(c) * sign for c in (F.lit(1), F.col("good"), F.col("toxic"))]
        return rows.groupBy("part", failed).agg(*[s.alias(m) for s, m in zip(sums, MEASURES, strict=True)])

    parts = counted(known, copy, 1).unionByName(counted(first, copy, -1)).unionByName(counted(first, "failed", 1))
    return parts.groupBy("part", "failed").agg(*[F.sum(m).alias(m) for m in MEASURES])


def survivors_by_subset(fails: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """What is left after each subset of the filters has run, the subset being the row's number in bits.

    ``fails`` has a row for each set of failures and a column per filter; ``sizes`` has what each set holds.
    """
    filters = fails.shape[1]
    left = np.empty((1 << filters, sizes.shape[1]), dtype=np.int64)
    active = np.zeros(len(fails), dtype=np.int64)
    alive, subset = sizes.sum(axis=0), 0
    left[0] = alive
    for step in range(1, 1 << filters):
        turned = (step & -step).bit_length() - 1
        subset ^= 1 << turned
        hit = fails[:, turned]
        if subset >> turned & 1:
            alive = alive - sizes[hit & (active == 0)].sum(axis=0)
            active[hit] += 1
        else:
            active[hit] -= 1
            alive = alive + sizes[hit & (active == 0)].sum(axis=0)
        left[subset] = alive
    return left


def steps_of(left: np.ndarray, failing: np.ndarray, letters: str) -> Iterable[dict]:
    """Every step of every order of the filters; ``failing`` has the documents that fail each of them."""
    whole = len(left) - 1
    unique = [int(left[whole ^ 1 << f, 0] - left[whole, 0]) for f in range(len(letters))]
    shapley = [0] * len(letters)
    rows = []
    for order in permutations(range(len(letters))):
        done = 0
        for step, f in enumerate(order, 1):
            lost = left[done] - left[done | 1 << f]
            done |= 1 << f
            shapley[f] += int(lost[0])
            rows.append((f, {
                "filter_order": "".join(letters[i] for i in order), "step": step, "kept": int(left[done, 0]),
                "removed": int(lost[0]), "redundant": int(failing[f] - lost[0]), "unique_fails": unique[f],
                "good_lost": int(lost[1]), "toxic_lost": int(lost[2]),
            }))
    return [row | {"shapley": shapley[f]} for f, row in rows]


def audit(counts: DataFrame, letters: str) -> DataFrame:
    """Every step of every order of the filters in each part, from its ``failure_counts``."""
    schema = pa.schema([(n, {"string": pa.string(), "int": pa.int32(), "bigint": pa.int64()}[t]) for n, t in (c.split() for c in AUDIT.split(", "))])

    def walk(key: tuple, table: pa.Table) -> pa.Table:
        fails = np.array([[letter in failed for letter in letters] for failed in table["failed"].to_pylist()])
        sizes = np.stack([table[m].to_numpy() for m in MEASURES], axis=1)
        steps = steps_of(survivors_by_subset(fails, sizes), sizes[:, 0] @ fails, letters)
        return pa.Table.from_pylist([{"part": key[0].as_py()} | s for s in steps], schema)

    return counts.groupBy("part").applyInArrow(walk, AUDIT)


def document_filter_audit(spark: SparkSession, root: str) -> DataFrame:
    """The five document filters in all 120 orders, per language."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return audit(failure_counts(docs, spark.read.parquet(f"{root}/labels.parquet")), "ABCDE")
