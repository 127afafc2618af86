"""Score texts for quality, learning from good texts and unlabelled ones only.

Labels of good texts can be trusted, while a corpus has too many kinds of junk to label them all.  So the
classifier sees trusted good texts and a sample of the corpus, a mixture of good and bad, and minimises the
non-negative unbiased risk: what good texts contribute to the loss of the mixture is subtracted, and
where the rest falls below zero, which only overfitting can do, the step goes the other way.

The risk needs the share of good texts in the corpus.  A first classifier, which tells good texts from the mixture,
gives it: above a threshold that leaves no bad text, the mixture has as many texts as its good ones have.  So its
share there, divided by that of the good texts, is read where this is lowest, margins of error included.

A text is described by how often each kind of character follows each other one, by how much its words, word
pairs and lines repeat, and by its length.  Whole texts are read; NULL and empty texts get a score like any other.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, FloatType

from billfold.llm.texts import window_names, word_names
from billfold.llm.toxicity import held_out

#: Trusted good texts and texts of the corpus to learn from, chosen by a hash of their ids.
GOOD, MIXED = 4_000, 8_000
#: Steps of the optimiser and its rate, and how strongly weights are held back.
STEPS, SPEED, HOLD = 1_500, 0.02, 1e-4
#: Chance that the estimated share of good texts lies beyond its margin of error.
DOUBT = 0.1

#: Least score of a text worth keeping: good texts are many, and dear to lose.
KEEP = 0.3

#: Kinds of characters: other, lower case, upper case, digit, space, line break, stop, symbol, and part of a letter beyond ASCII.
KINDS = np.zeros(256, dtype=np.uint8)
for _kind, _bytes in enumerate([b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t", b"\n\r", b".,;:!?'\"()-", b"#$%&*|<>{}[]\\/=+~^_@`"], 1):
    KINDS[list(_bytes)] = _kind
KINDS[128:] = 8
N_KINDS = 9


def _repeats(names: np.ndarray) -> list[float]:
    """Shares of distinct items and of the commonest one."""
    if not len(names):
        return [1.0, 0.0]
    counts = np.unique(names, return_counts=True)[1]
    return [len(counts) / len(names), counts.max() / len(names)]


def description(data: bytes) -> np.ndarray:
    """A text's features, each between 0 and about 1."""
    kinds = KINDS[np.frombuffer(data, dtype=np.uint8)]
    pairs = np.bincount(kinds[:-1] * N_KINDS + kinds[1:], minlength=N_KINDS**2) / max(1, len(kinds) - 1)
    words = word_names(data)
    lines = list(filter(bytes.strip, data.split(b"\n")))
    more = [*_repeats(words), *_repeats(window_names(words, 2)), len(set(lines)) / max(1, len(lines))]
    sizes = [np.log1p(len(words)) / 10, np.log1p(len(data) / max(1, len(words))) / 5]
    return np.concatenate([np.sqrt(pairs), more, sizes]).astype(np.float32)


def _table(descriptions: list) -> np.ndarray:
    return np.array(descriptions, dtype=np.float64).reshape(-1, len(description(b"")))


def _chance(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Scorer:
    """A linear classifier of descriptions; without any training text all scores are 0."""

    def __init__(self, mean: np.ndarray, spread: np.ndarray):
        self.mean, self.spread = mean, spread
        self.weights, self.good_share = np.zeros(len(mean) + 1), 0.0

    def _scaled(self, x: np.ndarray) -> np.ndarray:
        return np.column_stack([np.clip((x - self.mean) / self.spread, -6, 6), np.ones(len(x))])

    def scores(self, x: np.ndarray) -> np.ndarray:
        return _chance(self._scaled(x) @ self.weights) if self.good_share else np.zeros(len(x))

    @classmethod
    def fit(cls, good: np.ndarray, mixed: np.ndarray) -> Scorer:
        if not len(good) or not len(mixed):
            return cls(np.zeros(0), np.ones(0))
        self = cls(mixed.mean(axis=0), mixed.std(axis=0) + 1e-3)
        good, mixed = self._scaled(good), self._scaled(mixed)
        apart = lowest_risk(good, mixed, None)
        self.good_share = share_of_good(good @ apart, mixed @ apart)
        self.weights = lowest_risk(good, mixed, self.good_share)
        return self


def lowest_risk(good: np.ndarray, mixed: np.ndarray, share: float | None) -> np.ndarray:
    """Weights of the least logistic risk, by Adam.

    With the ``share`` of good texts in the mixture, the risk is the non-negative unbiased one of good against bad
    texts; without it, that of good texts against the mixture.
    """
    w, mean, square = np.zeros((3, good.shape[1]))
    for step in range(1, STEPS + 1):
        g, m = good @ w, mixed @ w
        as_good = (_chance(g) - 1) @ good / len(good)
        as_bad = _chance(m) @ mixed / len(mixed)
        if share is None:
            slope = as_good + as_bad
        else:
            as_bad -= share * (_chance(g) @ good) / len(good)
            rest = np.logaddexp(0, m).mean() - share * np.logaddexp(0, g).mean()
            slope = share * as_good + as_bad if rest >= 0 else -as_bad
        slope += HOLD * w
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
        w = w - SPEED * mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return w


def share_of_good(good: np.ndarray, mixed: np.ndarray) -> float:
    """The share of good texts in a mixture, from the margins of both."""
    good, mixed = np.sort(good), np.sort(mixed)
    above = np.arange(len(good), 0, -1) / len(good)
    mixed_above = 1 - np.searchsorted(mixed, good) / len(mixed)
    error = sum(np.sqrt(np.log(4 / DOUBT) / 2 / len(x)) for x in (good, mixed))
    best = np.argmin((mixed_above + error) / above)
    return float(np.clip(mixed_above[best] / above[best], 0.01, 1))


@F.arrow_udf(ArrayType(FloatType()))
def _described(texts: pa.Array) -> pa.Array:
    return pa.array([description((t or "").encode()) for t in texts.to_pylist()], pa.list_(pa.float32()))


def train(docs: DataFrame, labels: DataFrame) -> Scorer:
    """Fit a scorer on at most ``GOOD`` trusted and ``MIXED`` other documents, none of them held out.

    Only descriptions reach the driver.  Where ids repeat, further rows of the chosen documents may take the places of others.
    """
    by_chance = [F.xxhash64("doc_id"), F.col("doc_id")]
    trusted = labels.where(~held_out() & (F.col("quality") == 1))
    mixture = docs.where(~held_out())
    found = []
    for ids, n in ((trusted, GOOD), (mixture, MIXED)):
        chosen = ids.select("doc_id").orderBy(*by_chance).limit(n).distinct()
        described = docs.join(F.broadcast(chosen), "doc_id").select("doc_id", _described("text").alias("x"))
        found.append(_table(described.limit(n).toArrow().sort_by("doc_id")["x"].to_pylist()))
    return Scorer.fit(*found)


def quality(scorer: Scorer, text: str = "text") -> Column:
    """The chance that a text is good."""

    @F.arrow_udf(DoubleType())
    def scored(texts: pa.Array) -> pa.Array:
        return pa.array(scorer.scores(_table([description((t or "").encode()) for t in texts.to_pylist()])))

    return scored(text)


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its quality score, and whether its label was held out from training."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    scorer = train(docs, spark.read.parquet(f"{root}/labels.parquet"))
    scored = docs.select("doc_id", held_out().alias("held_out"), quality(scorer).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= KEEP).cast("int"))
