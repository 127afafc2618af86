"""Score texts for toxicity with a support vector machine on a subsequence string kernel.

The kernel compares two words by the letters that they have in common in the same order, three at a time,
with gaps allowed at a discount.  So ``id-iot`` and ``idiots`` stay close to ``idiot``.
Nystroem landmarks, words that set toxic texts apart and words that don't, span the space in
which the machine is trained.  A text is as toxic as its worst word.  As only whole texts have labels,
words that are frequent in toxic texts and rare in others serve as examples; each round adds
the harmless words that the machine takes for toxic.

The kernel is a product of explicit letter-triple features, so a first machine folds into one weight
per triple, and scoring a word is a sum over its triples.  It passes few words on to a second machine, whose
kernel is a power of the first and so tells close words apart.  Empty and NULL texts score low.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from billfold.llm.texts import mix, window_names, word_names

#: Labelled texts to train on, harmless and toxic, chosen by a hash of their id.
TEXTS = (1_800, 900)
#: Landmarks of either kind, harmless words taken from a text in a round, and rounds.
LANDMARKS, HARD, ROUNDS = 160, 6, 6
#: Share of the toxic texts with a word, and its log-odds to be in one, that make it an example of a toxic word.
SEEN, ODDS = 0.02, 3.0
#: Steepness of the score around the threshold.
SLOPE = 6.0
#: Power of the second machine's kernel, and how far below its examples the first machine passes words on.
POWER, ROOM = 4, 0.3
#: Hashed letter triples, longest span of a triple, and discount for each letter of a gap.
TRIPLES, SPAN, DECAY = 1 << 15, 5, 0.6
#: Words whose products are held at once in training.
ROWS = 1_000
#: A word longer than this is compared by its parts of this length.
PART = 40

GAPS = [(a, b, DECAY ** (a + b - 2)) for a in range(1, SPAN) for b in range(1, SPAN - a + 1)]


def words_of(text: str | None) -> set[str]:
    """Distinct lower-cased words, letters and digits only; very long ones in parts."""
    words = {w if w.isalnum() else "".join(filter(str.isalnum, w)) for w in set((text or "").lower().split())}
    return {p for w in words for p in ((w,) if len(w) <= PART else (w[i : i + PART] for i in range(0, len(w), PART // 2)))}


def triples(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word, hashed triple and normalised weight of every gapped letter triple."""
    joined = "".join(f"^{w}$" for w in words)
    codes = np.frombuffer(joined.encode("utf-32-le"), dtype=np.uint32).astype(np.uint64)
    own = np.repeat(np.arange(len(words)), [len(w) + 2 for w in words])
    found = []
    for a, b, weight in GAPS:
        n = len(codes) - a - b
        if n > 0:
            whole = np.flatnonzero(own[:n] == own[a + b :])
            name = (codes[whole] * np.uint64(1_000_003) + codes[whole + a]) * np.uint64(1_000_003) + codes[whole + a + b]
            name = name * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(48)
            found.append((own[whole], name.astype(np.int64) % TRIPLES, np.full(len(whole), weight)))
    word, triple, weight = (np.concatenate(x) for x in zip(*found, strict=True)) if found else (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))
    norm = np.sqrt(np.bincount(word, weight**2, len(words)))
    return word, triple, weight / norm[word]


def word_scores(words: list[str], weights: np.ndarray, words_at_once: int = 2_000) -> np.ndarray:
    """Sums of the words' triple weights; one column per column of ``weights``."""
    found = [np.empty((0, *weights.shape[1:]), dtype=weights.dtype)]
    for a in range(0, len(words), words_at_once):
        part = words[a : a + words_at_once]
        word, triple, weight = triples(part)
        if weights.ndim == 1:
            found.append(np.bincount(word, weights[triple] * weight, len(part)))
        else:
            order = np.argsort(word, kind="stable")
            heads = np.flatnonzero(np.diff(word[order], prepend=-1))
            sums = np.zeros((len(part), weights.shape[1]), dtype=np.float32)
            sums[word[order][heads]] = np.add.reduceat(weights[triple[order]] * weight[order, None].astype(np.float32), heads)
            found.append(sums)
    return np.concatenate(found)


def landmark_table(landmarks: list[str]) -> np.ndarray:
    """Triples by landmarks: a word's triple weights times it are its similarities."""
    table = np.zeros((TRIPLES, len(landmarks)), dtype=np.float32)
    word, triple, weight = triples(landmarks)
    np.add.at(table, (triple, word), weight)
    return table


def _machine(x: np.ndarray, y: np.ndarray, each: np.ndarray, steps: int = 25, loss: float = 20_000.0) -> np.ndarray:
    """Weights of a linear machine through the origin with squared hinge loss, by Newton's method."""
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        short = np.flatnonzero(y * (x @ w) < 1)
        inner, outer = np.eye(len(w)), np.zeros(len(w))
        for part in np.split(short, range(ROWS, len(short), ROWS)):
            close = x[part].astype(np.float64)
            own = close * (loss * each[part])[:, None]
            inner += own.T @ close
            outer += own.T @ y[part]
        new = np.linalg.solve(inner, outer)
        if np.allclose(new, w, atol=1e-6):
            break
        w = new
    return w


def originals(texts: list[str | None], hashes: int = 8, same: int = 3) -> list[int]:
    """Texts without those that share much of their wording with an earlier one, told by least hashes."""
    seen: set[tuple[int, int]] = set()
    out = []
    for i, text in enumerate(texts):
        words = word_names((text or "").lower().encode())
        if len(words):
            names = window_names(words, min(3, len(words)))
            least = [(h, int(mix(names + np.uint64(h << 32)).min())) for h in range(hashes)]
            if sum(x in seen for x in least) < same:
                out.append(i)
            seen.update(least)
    return out


class Scorer:
    """Both machines, and the slope and shift that turn a margin into a chance."""

    def __init__(self, weights: np.ndarray, gate: float, landmarks: list[str], close: np.ndarray, slope: float, shift: float):
        self.weights, self.gate, self.landmarks, self.close, self.slope, self.shift = weights, gate, landmarks, close, slope, shift
        self.table: np.ndarray | None = None

    def __getstate__(self) -> dict:
        return self.__dict__ | {"table": None}  # each worker builds its own

    def word_margins(self, words: list[str]) -> np.ndarray:
        """The second machine's margins of the words that the first one passes on, -1 for others."""
        if self.table is None:
            self.table = landmark_table(self.landmarks)
        out = np.full(len(words), -1.0)
        passed = np.flatnonzero(word_scores(words, self.weights) > self.gate)
        near = word_scores([words[i] for i in passed], self.table, 50)
        out[passed] = np.maximum(-1, near**POWER @ self.close[:-1] + self.close[-1])
        return out

    def margins(self, texts: Iterable[str | None]) -> np.ndarray:
        sets = [words_of(t) for t in texts]
        words = list(set().union(*sets))
        known = dict(zip(words, self.word_margins(words).tolist(), strict=True))
        return np.array([max(map(known.__getitem__, s), default=-1.0) for s in sets])

    def scores(self, texts: Iterable[str | None]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.margins(texts) + self.shift, -50, 50)))

    @classmethod
    def fit(cls, texts: list[str | None], toxic: np.ndarray) -> Scorer:
        """Train on whole labelled texts; without both classes every text scores near 0."""
        own = originals(texts)
        sets, toxic = [sorted(words_of(texts[i])) for i in own], toxic[own]
        if not toxic.any() or toxic.all():
            return cls(np.zeros(TRIPLES), 0.0, [], np.zeros(1), 0.0, -10.0)
        bad, fine = Counter(), Counter()
        for s, t in zip(sets, toxic, strict=True):
            (bad if t else fine).update(s)
        share = toxic.sum() / len(toxic)
        lift = {w: np.log((bad[w] + 0.5) / share) - np.log((fine[w] + 0.5) / (1 - share)) for w in set().union(*sets)}
        words = sorted(lift)
        place = {w: i for i, w in enumerate(words)}
        members = [np.array([place[w] for w in s], dtype=np.int64) for s in sets]
        value = np.array([lift[w] * np.sqrt(bad[w] + fine[w]) for w in words])
        apart = [words[i] for i in np.argsort(-value, kind="stable")[:LANDMARKS]]
        common = [w for w, _ in sorted(fine.items(), key=lambda x: (-x[1], x[0]))[:LANDMARKS]]
        sure = {place[w] for w in apart if bad[w] >= SEEN * toxic.sum() and lift[w] >= ODDS}
        harmless = {place[w] for w, _ in fine.most_common(3_000)} - sure
        for _ in range(ROUNDS):
            hard = {int(i) for m, t in zip(members, toxic, strict=True) if not t for i in m[np.argsort(-value[m], kind="stable")[:HARD]]}
            harmless |= hard - sure
            close = [words[i] for i in sorted(hard, key=lambda i: (-value[i], i))[:LANDMARKS]]
            weights = cls._fit_words([words[i] for i in sorted(sure)], [words[i] for i in sorted(harmless)], sorted({*apart, *common, *close}))
            value = word_scores(words, weights)
        examples = [words[i] for i in sorted(sure)]
        landmarks = sorted({*apart, *close})
        gate = float(value[sorted(sure)].min(initial=0)) - ROOM
        ruled = [words[i] for i in sorted(harmless) if value[i] > gate - ROOM]
        self = cls(weights, gate, landmarks, cls._fit_close(examples, ruled, landmarks), SLOPE, 0.0)
        value = self.word_margins(words)
        margin = np.array([value[m].max(initial=-1) for m in members])
        # The threshold errs least on both classes alike, midway between the texts on either side.
        order = np.argsort(margin, kind="stable")
        right = np.cumsum(~toxic[order]) / (~toxic).sum() - np.cumsum(toxic[order]) / toxic.sum()
        cut = min(int(right.argmax()), len(order) - 2)
        middle = margin[order[cut : cut + 2]].mean()
        self.shift, self.table = -SLOPE * middle, None
        return self

    @staticmethod
    def _fit_words(toxic: list[str], harmless: list[str], landmarks: list[str]) -> np.ndarray:
        """Train the machine in the landmarks' space, and fold it into weights of triples."""
        table = landmark_table(landmarks)
        values, vectors = np.linalg.eigh(word_scores(landmarks, table, 50).astype(np.float64))
        root = vectors[:, values > 1e-4] / np.sqrt(values[values > 1e-4])
        x = word_scores([*toxic, *harmless], table, 50) @ root.astype(np.float32)
        each = np.repeat([0.5 / max(1, len(toxic)), 5 / max(1, len(harmless))], [len(toxic), len(harmless)])
        folded = root @ _machine(x, np.repeat([1.0, -1.0], [len(toxic), len(harmless)]), each)
        return np.concatenate([part @ folded for part in np.split(table, 32)])

    @staticmethod
    def _fit_close(toxic: list[str], harmless: list[str], landmarks: list[str]) -> np.ndarray:
        """Train the second machine; one weight per landmark, and the bias."""
        table = landmark_table(landmarks)
        values, vectors = np.linalg.eigh(word_scores(landmarks, table, 50).astype(np.float64) ** POWER)
        root = vectors[:, values > 1e-4] / np.sqrt(values[values > 1e-4])
        x = np.column_stack([word_scores([*toxic, *harmless], table, 50) ** POWER @ root, np.ones(len(toxic) + len(harmless))])
        each = np.repeat([0.5 / max(1, len(toxic)), 0.5 / max(1, len(harmless))], [len(toxic), len(harmless)])
        w = _machine(x, np.repeat([1.0, -1.0], [len(toxic), len(harmless)]), each)
        return np.append(root @ w[:-1], w[-1])


def held_out(doc_id: str = "doc_id") -> Column:
    """Documents whose labels are never learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def train(docs: DataFrame, labels: DataFrame) -> Scorer:
    """Fit a scorer on at most ``TEXTS`` labelled documents."""
    usable = labels.where(~held_out() & F.col("toxic").isNotNull()).select("doc_id", "toxic")
    by_chance = [F.xxhash64("doc_id"), F.col("doc_id")]
    chosen = [usable.where(F.col("toxic") == t).orderBy(*by_chance).limit(n) for t, n in enumerate(TEXTS)]
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen[0].union(chosen[1])), "doc_id").toArrow().sort_by("doc_id")
    return Scorer.fit(sample["text"].to_pylist(), sample["toxic"].to_numpy() == 1)


def toxicity(scorer: Scorer, text: str = "text", texts_at_once: int = 500) -> Column:
    """The chance that a text is toxic."""

    @F.arrow_udf(DoubleType())
    def scored(texts: pa.Array) -> pa.Array:
        parts = [scorer.scores(texts[a : a + texts_at_once].to_pylist()) for a in range(0, len(texts), texts_at_once)]
        return pa.array(np.concatenate([np.empty(0), *parts]))

    return scored(text)


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the rows that score 0.5 or more; all columns stay."""
    return docs.where(toxicity(train(docs, labels)) < 0.5)


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its toxicity score, and whether its label was held out from training."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    scorer = train(docs, spark.read.parquet(f"{root}/labels.parquet"))
    scored = docs.select("doc_id", held_out().alias("held_out"), toxicity(scorer).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
