"""Remove passages that repeat earlier ones, by hashes of every window of words.

Each text is read as words; every window of ``WINDOW`` consecutive words gets a
Rabin-Karp hash.  Windows are counted over the whole corpus, and a window whose words
also start earlier (in a document with a smaller id, or earlier in the same one) is
marked.  Overlapping and touching marks merge into maximal intervals, which are removed.
The first copy of a passage always stays.

Rows are told apart by ``doc_id``.  Rows that share one, or have none, count as one
document: equal rows get the same result, and differing texts share their intervals.
NULL and empty texts have no words and stay as they are.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from billfold.llm.occurrences import FEW_ROWS, groups_for, id_key, repeated_runs
from billfold.llm.texts import SOLID, window_names, word_names

#: Consecutive words that make a repeated passage.
WINDOW = 20
#: Times the usual number of groups of names: windows of words are many, and a task holds one group.
GROUPS = 2
DIGEST = StructType().add("n_words", LongType()).add("n_removed", LongType()).add("kept_sha256", StringType())


def repeated_word_runs(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per document with repeated passages: ``doc_key`` and word intervals ``begins``, ``ends``."""

    def entries(data: bytes) -> tuple[np.ndarray, np.ndarray]:
        names = window_names(word_names(data), window)
        return names, np.arange(len(names))

    return repeated_runs(docs.select(id_key(), "text"), entries, window, GROUPS * groups_for(docs))


def _with_runs(docs: DataFrame, window: int) -> DataFrame:
    """All columns as ``row``, next to the word intervals to remove.

    Texts are shuffled to their intervals whatever the size of either, so that a run's needs grow evenly with the corpus.
    """
    rows = docs.select(id_key().alias("doc_key"), F.struct("*").alias("row"))
    return rows.join(repeated_word_runs(docs, window).hint("merge"), "doc_key", "left")


def _removed(n: int, begins: list[int] | None, ends: list[int] | None) -> np.ndarray:
    gone = np.zeros(n, dtype=bool)
    for a, b in zip(begins or (), ends or (), strict=True):
        gone[a:b] = True
    return gone


def without_words(data: bytes, begins: list[int], ends: list[int]) -> bytes:
    """The text without the words of the intervals and the white space after each of them."""
    solid = SOLID[np.frombuffer(data, dtype=np.uint8)]
    starts = np.flatnonzero(solid & ~np.append(False, solid[:-1]))
    starts = np.append(starts, len(data))
    at, kept = 0, []
    for a, b in zip(begins, ends, strict=True):
        kept.append(data[at : starts[min(a, len(starts) - 1)]])
        at = starts[min(b, len(starts) - 1)]
    return b"".join([*kept, data[at:]])


@F.arrow_udf(StringType())
def _cut(text: pa.Array, begins: pa.Array, ends: pa.Array) -> pa.Array:
    def cut(t: pa.Array, a: pa.Array, b: pa.Array) -> pa.Array:
        rows = zip(t.cast(pa.binary()).to_pylist(), a.to_pylist(), b.to_pylist(), strict=True)
        return pa.array([t if t is None or a is None else without_words(t, a, b) for t, a, b in rows], pa.binary()).cast(pa.string())

    parts = [[x.slice(at, FEW_ROWS) for x in (text, begins, ends)] for at in range(0, max(1, len(text)), FEW_ROWS)]
    return pa.concat_arrays([cut(*p) for p in parts])


@F.arrow_udf(DIGEST)
def _digest(text: pa.Array, begins: pa.Array, ends: pa.Array) -> pa.Array:
    out = []
    for t, a, b in zip(text.cast(pa.binary()).to_pylist(), begins.to_pylist(), ends.to_pylist(), strict=True):
        words = (t or b"").split()
        gone = _removed(len(words), a, b)
        kept = [w for w, g in zip(words, gone, strict=True) if not g] if a else words
        out.append({"n_words": len(words), "n_removed": int(gone.sum()), "kept_sha256": hashlib.sha256(b" ".join(kept)).hexdigest()})
    return pa.array(out, pa.struct({"n_words": pa.int64(), "n_removed": pa.int64(), "kept_sha256": pa.string()}))


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` with later copies of passages cut from ``text``; all rows and columns stay."""
    cut = _with_runs(docs, window).select("row", _cut("row.text", "begins", "ends").alias("cut"))
    return cut.select(*(F.col("cut").alias("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns))


def repeated_passage_digest(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its words, how many stand in repeated passages, and a digest of the rest."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    found = _with_runs(docs, WINDOW).select("row.doc_id", _digest("row.text", "begins", "ends").alias("d"))
    return found.select("doc_id", "d.*")
