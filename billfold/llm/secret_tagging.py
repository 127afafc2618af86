"""Find secrets in texts with fixed patterns and a linear-chain conditional random field.

The patterns find key assignments, access keys and long hexadecimal strings.  The random
field tags every word of a text as beginning, inside or outside a secret, from its shape, its
neighbours and the whole text around it, and so also finds secrets that no pattern names.  It
is trained on windows of the given corpus.  The patterns' matches are its labels, and some
windows get a random string in place of a word, so that it learns secrets without a keyword.

Most words are outside by so much that no neighbour can change it.  They cut the chain into short
pieces, which Viterbi decodes exactly: the tags are the likeliest ones of the whole text.

Positions count code points, ends are exclusive.  A NULL text counts as empty and has no spans.
"""

from __future__ import annotations

import hashlib
import random
import re
import string
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

#: Key assignments, access keys and hexadecimal strings, with the group and length that count.
PATTERNS = {
    "assign": (re.compile(r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 2, 8),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    "hex": (re.compile(r"[0-9a-f]{32,}"), 0, 32),
}
KEYWORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
#: A word ends at blanks, quotes, brackets and the signs between a name and its value; ideographs stand apart.
_END = r"""\s"'`,;:=()<>\[\]{}|\u2e80-\uffff"""
WORD = re.compile(rf"([\u2e80-\uffff]+|[^{_END}.!?]+(?:[.!?]++[^{_END}.!?]+)*+)")

#: Kinds of characters: digits, small and capital letters, letters beyond ASCII as "e", and all others.
KINDS = {i: "0" if chr(i).isdigit() else "a" if chr(i).islower() else "A" if chr(i).isupper() else "-" for i in range(128)}
FOREIGN, NOT_HEX, CONSONANTS = re.compile(r"[^\x00-\x7f]"), re.compile(r"[^0-9a-f]"), re.compile(r"[b-df-hj-np-tv-xzB-DF-HJ-NP-TV-XZ]{5}")

#: Windows to train on, and their words.
SAMPLE, WINDOW = 10_000, 8
#: Feature weights, features of a word, and tags: outside, begin, inside.
WEIGHTS, FEATURES, TAGS = 1 << 13, 14, 3
#: Words and separators whose scores a task keeps.
KNOWN = 1 << 18

Span = tuple[str, int, int]


def _matches(text: str) -> list[tuple[int, int, str, int, int]]:
    """Matches of the fixed patterns: start, rank of the kind, kind, end, and start of the secret itself."""
    out = []
    lower = text.lower()
    for rank, (kind, (pattern, group, least)) in enumerate(PATTERNS.items()):
        if kind == "assign" and not any(k in lower for k in KEYWORDS):
            continue
        out += [(m.start(), rank, kind, m.end(), m.start(group)) for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least]
    return sorted(out)


def pattern_spans(text: str) -> list[Span]:
    """Matches of the fixed patterns as (kind, start, end), in order of start, then kind."""
    return [(kind, a, b) for a, _, kind, b, _ in _matches(text)]


def _hashed(feature: str) -> int:
    return zlib.crc32(feature.encode("utf-8", "replace")) % WEIGHTS


@lru_cache(KNOWN)
def _shape_features(kinds: str, is_hex: bool, is_hard: bool, different: int) -> tuple[int, ...]:
    shape = re.sub(r"(.)\1+", r"\1", kinds)
    found = [
        "bias",
        f"length {min(len(kinds) // 4, 16)}",
        f"kinds {''.join(sorted(set(kinds)))} {len(kinds) > 7}",
        f"changes {min(len(shape), 12)}",
        f"hex {is_hex} {min(len(kinds) // 8, 8)}",
        f"head {kinds[:4]}",
        f"digits {10 * kinds.count('0') // len(kinds)}",
        f"consonants {is_hard} {min(len(kinds) // 8, 4)}",
        f"different {different} {min(len(kinds) // 8, 4)}",
    ]
    return tuple(map(_hashed, found))


def word_features(word: str) -> tuple[int, ...]:
    """What a word looks like."""
    kinds = word.translate(KINDS)
    if not word.isascii():
        kinds = FOREIGN.sub("e", kinds)
    if len(word) < 8:
        return _shape_features(kinds, False, False, 10)
    return _shape_features(kinds, not NOT_HEX.search(word), bool(CONSONANTS.search(word)), 10 * len(set(word)) // len(word))


def side_features(piece: str) -> tuple[int, int]:
    """Features that a word or separator gives to the word after it and to the one before it."""
    name = zlib.crc32(piece.strip().lower()[-24:].encode("utf-8", "replace"))
    return name % WEIGHTS, (name >> 16) % WEIGHTS


def text_feature(text: str, words: int, odd: int) -> int:
    """A feature of the whole text: its share of words with other signs than letters, and if it has braces."""
    return _hashed(f"text {(16 * odd // max(1, words)).bit_length()} {'{' in text}")


def _invented(rnd: random.Random) -> str:
    """A random string like those that serve as passwords and keys."""
    signs = rnd.choice([string.ascii_letters, string.ascii_letters + string.digits, string.ascii_letters + string.digits + "&$#%*@+/_-"])
    body = "".join(rnd.choices(signs, k=rnd.randint(20, 44) if signs == string.ascii_letters else rnd.randint(10, 40)))
    return rnd.choice(["", "", "", "sk_", "key-"]) + body


def _examples(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Windows to learn from: their words' features, and their tags.

    A text gives every window with a match of the patterns, one other, one other with a word that is not all
    letters, and sometimes one with an invented secret.
    """
    for batch in batches:
        found: list[tuple[bytes, bytes]] = []
        for text in batch.column(0).to_pylist():
            pieces = WORD.split(text or "")
            words = pieces[1::2]
            if not words:
                continue
            rnd = random.Random(zlib.crc32(text.encode("utf-8", "replace")))
            odd = [i for i, w in enumerate(words) if not w.isalpha()]
            whole = text_feature(text, len(words), len(odd))
            secret = np.zeros(len(words), dtype=bool)
            matches = _matches(text)
            ends = np.cumsum([len(p) for p in pieces]) if matches else None
            for _, _, _, b, a in matches:
                secret |= (ends[:-1:2] < b) & (a < ends[1::2])

            def window(n: int, at: int | None = None) -> None:
                """Window ``n``, with an invented secret in place of the word ``at``."""
                some, tags, own = range(n * WINDOW, min(len(words), (n + 1) * WINDOW)), [], []
                for i in some:
                    new = i == at
                    sides = [side_features(pieces[k])[k > 2 * i + 1] if 0 <= k < len(pieces) else 0 for k in (2 * i - 1, 2 * i, 2 * i + 2, 2 * i + 3)]
                    own += [*word_features(_invented(rnd) if new else words[i]), *sides, whole]
                    tags.append(0 if not (new or secret[i]) else 2 if tags and tags[-1] else 1)
                found.append((np.array(own, dtype=np.int16).tobytes(), bytes(tags)))

            for n in np.unique(np.flatnonzero(secret) // WINDOW).tolist():
                window(n)
            plain = rnd.randrange(len(words))
            for i in {plain // WINDOW, *(x // WINDOW for x in rnd.sample(odd, min(1, len(odd))))}:
                if not secret[i * WINDOW : (i + 1) * WINDOW].any():
                    window(i)
            if rnd.random() < 0.25:
                window(plain // WINDOW, plain)
        yield pa.record_batch({"words": pa.array([w for w, _ in found], pa.binary()), "tags": pa.array([t for _, t in found], pa.binary())})


class Field:
    """Weights of a linear-chain conditional random field over hashed features."""

    def __init__(self, emit: np.ndarray, move: np.ndarray):
        self.emit, self.move = emit, move
        #: Rows of ``scores`` by word or separator: as the word itself, before and after another, and if it is odd.
        self.place: dict[str, int] = {}
        self.scores = np.zeros((0, 3 * TAGS + 1), dtype=np.float32)

    @classmethod
    def fit(cls, words: list[np.ndarray], tags: list[np.ndarray], steps: int = 150, rate: float = 0.1) -> Field:
        """Maximise the likelihood of the tags; chains start outside a secret."""
        self = cls(np.zeros((WEIGHTS, TAGS)), np.zeros((TAGS, TAGS)))
        n = len(words)
        if not n:
            self.emit[:, 0] = 1
            return self
        x, y, real = np.zeros((n, WINDOW, FEATURES), dtype=np.int64), np.zeros((n, WINDOW), dtype=np.int64), np.zeros((n, WINDOW), dtype=bool)
        for i, (w, t) in enumerate(zip(words, tags, strict=True)):
            x[i, : len(t)], y[i, : len(t)], real[i, : len(t)] = np.reshape(w, (-1, FEATURES)), t, True
        longest = int(real.sum(axis=1).max())
        x, y, real = x[:, :longest], y[:, :longest], real[:, :longest]
        before = np.concatenate([np.zeros((n, 1), dtype=np.int64), y[:, :-1]], axis=1)
        sums = [np.zeros_like(self.emit), np.zeros_like(self.move)]
        column = np.ascontiguousarray(x.reshape(-1, FEATURES).T)
        target = np.eye(TAGS)[y] * real[..., None]
        moved = np.zeros((TAGS, TAGS))
        np.add.at(moved, (before[real], y[real]), 1)
        for _ in range(steps):
            score = sum(self.emit[c] for c in column).reshape(n, longest, TAGS)
            own, move = np.exp(score - score.max(axis=2, keepdims=True)), np.exp(self.move)
            # Probabilities up to a factor for each window, which the last step divides out.
            forward, back = np.zeros((longest + 1, n, TAGS)), np.ones((longest + 1, n, TAGS))
            forward[0, :, 1:], forward[0, :, 0] = 0, 1
            for t in range(longest):
                step = forward[t] @ move * own[:, t]
                forward[t + 1] = step / step.sum(axis=1, keepdims=True)
            for t in range(longest - 1, -1, -1):
                step = np.where(real[:, t, None], (own[:, t] * back[t + 1]) @ move.T, 1)
                back[t] = step / step.sum(axis=1, keepdims=True)
            wrong, pairs = np.zeros((n, longest, TAGS)), -moved
            for t in range(longest):
                after = own[:, t] * back[t + 1]
                total = (forward[t] @ move * after).sum(axis=1, keepdims=True) / real[:, t, None].clip(1e-300)
                wrong[:, t] = forward[t] @ move * after / total
                pairs += (forward[t] / total).T @ after * move
            wrong -= target
            slope = np.stack([np.bincount(x.ravel(), np.repeat(wrong[..., k], FEATURES), WEIGHTS) for k in range(1, TAGS)], axis=1)
            slope = np.column_stack([-slope.sum(axis=1), slope])
            for value, g, seen in zip((self.emit, self.move), (slope / n + 1e-5 * self.emit, pairs / n), sums, strict=True):
                seen += g * g
                value -= rate * g / np.sqrt(seen + 1e-10)
        return self

    def _known(self, pieces: list[str]) -> np.ndarray:
        """Rows of ``scores`` for the words and separators of a text."""
        if len(self.place) > KNOWN:
            self.place = {}
        new = [p for p in set(pieces) if p not in self.place]
        if new:
            at = len(self.place)
            if at + len(new) > len(self.scores):
                more = np.zeros((2 * (at + len(new)), self.scores.shape[1]), dtype=np.float32)
                more[:at] = self.scores[:at]
                self.scores = more
            sides = np.fromiter(chain.from_iterable(map(side_features, new)), np.int64, 2 * len(new)).reshape(-1, 2)
            shapes: dict[tuple[int, ...], int] = {}
            shape = [shapes.setdefault(word_features(p or " "), len(shapes)) for p in new]
            own = self.emit[np.array(list(shapes))].sum(axis=1)[shape]
            scores = self.scores[at : at + len(new)]
            scores[:, :TAGS], scores[:, TAGS : 2 * TAGS], scores[:, 2 * TAGS : 3 * TAGS] = own, self.emit[sides[:, 0]], self.emit[sides[:, 1]]
            scores[:, -1] = [not p.isalpha() for p in new]
            self.place.update(zip(new, range(at, at + len(new)), strict=True))
        return np.fromiter(map(self.place.__getitem__, pieces), dtype=np.int64, count=len(pieces))

    def word_scores(self, text: str, pieces: list[str]) -> np.ndarray:
        """The score of each tag for every word of a text, without its neighbours' tags."""
        known = self._known(pieces)
        rows = self.scores[known]
        own, between = rows[1::2], rows[::2]
        before, after = slice(TAGS, 2 * TAGS), slice(2 * TAGS, 3 * TAGS)
        score = own[:, :TAGS] + between[:-1, before] + between[1:, after]
        score[1:] += own[:-1, before]
        score[:-1] += own[1:, after]
        score[:1] += self.emit[0]
        score[-1:] += self.emit[0]
        return score + self.emit[text_feature(text, len(own), int(own[:, -1].sum()))]

    def viterbi(self, scores: np.ndarray, last: bool = True) -> list[int]:
        """The likeliest tags after a word outside; unless these are the ``last`` words, one outside follows too."""
        best, back = np.array([0.0, -1e9, -1e9]), []
        for score in scores:
            step = best[:, None] + self.move + score
            back.append(step.argmax(axis=0))
            best = step.max(axis=0)
        out = [int((best if last else best + self.move[:, 0]).argmax())]
        for b in back[:0:-1]:
            out.append(int(b[out[-1]]))
        return out[::-1]

    def tags(self, scores: np.ndarray) -> np.ndarray:
        """The likeliest tags of all words of a text."""
        # The most that other tags than outside can gain by their neighbours.
        through = self.move[:, 1:, None] + self.move[None, 1:, :] - self.move[:, :1, None] - self.move[None, :1, :]
        gain = max(through.max(), (self.move[:, 1:] - self.move[:, :1]).max())
        open_ = scores[:, 0] - scores[:, 1:].max(axis=1) <= gain + 1e-9
        out = np.zeros(len(scores), dtype=np.int8)
        edges = np.flatnonzero(np.diff(np.concatenate([[False], open_, [False]]).astype(np.int8)))
        for a, b in edges.reshape(-1, 2).tolist():
            out[a:b] = self.viterbi(scores[a:b], b == len(scores))
        return out


def train(docs: DataFrame) -> Field:
    """Fit the random field on at most ``SAMPLE`` windows, chosen by a hash of their features."""
    rows = docs.select("text").mapInArrow(_examples, "words binary, tags binary")
    rows = rows.orderBy(F.xxhash64("words"), "words", "tags").limit(SAMPLE).collect()
    return Field.fit([np.frombuffer(r["words"], np.int16) for r in rows], [np.frombuffer(r["tags"], np.int8) for r in rows])


def secret_spans(text: str, field: Field) -> tuple[list[Span], list[Span]]:
    """The patterns' spans, and those together with the random field's own, kind ``tagged``.

    Tagged words that a pattern covers are left to it.
    """
    base = pattern_spans(text)
    pieces = WORD.split(text)
    tags = field.tags(field.word_scores(text, pieces))
    more: list[Span] = []
    if tags.any():
        ends, last = np.cumsum([len(p) for p in pieces]).tolist(), -2
        for i in np.flatnonzero(tags).tolist():
            a, b = ends[2 * i], ends[2 * i + 1]
            if any(s[1] < b and a < s[2] for s in base):
                continue
            if tags[i] == 2 and last == i - 1:
                more[-1] = ("tagged", more[-1][1], b)
            else:
                more.append(("tagged", a, b))
            last = i
    return base, sorted([*base, *more], key=lambda s: (s[1], [*PATTERNS, "tagged"].index(s[0])))


def _joined(spans: list[Span]) -> str:
    return ",".join(f"{k}:{a}:{b}" for k, a, b in spans)


def _redacted(text: str, spans: list[Span]) -> str:
    at, kept = 0, []
    for _, a, b in spans:
        if b > at:
            kept += [text[at:a], "[SECRET]"] if a >= at else []
            at = b
    return "".join([*kept, text[at:]])


def redact_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``[SECRET]``; all rows and columns stay."""
    field = train(docs)

    @F.arrow_udf(StringType())
    def redacted(text: pa.Array) -> pa.Array:
        return pa.array([t and _redacted(t, secret_spans(t, field)[1]) for t in text.to_pylist()], pa.string())

    return docs.withColumn("text", redacted("text"))


def span_digest(field: Field, text: str = "text") -> Column:
    """Counts of the patterns' spans, a digest of them, and all spans as text."""
    kind = StructType().add("n_assign", LongType()).add("n_access", LongType()).add("n_hex", LongType()).add("base_sha256", StringType()).add("spans", StringType())

    @F.arrow_udf(kind)
    def digest(texts: pa.Array) -> pa.Array:
        out = []
        for t in texts.to_pylist():
            base, spans = secret_spans(t or "", field)
            counts = {f"n_{k}": sum(s[0] == k for s in base) for k in PATTERNS}
            out.append(counts | {"base_sha256": hashlib.sha256(_joined(base).encode()).hexdigest(), "spans": _joined(spans)})
        return pa.array(out, pa.struct({"n_assign": pa.int64(), "n_access": pa.int64(), "n_hex": pa.int64(), "base_sha256": pa.string(), "spans": pa.string()}))

    return digest(text)


def secret_report(spark: SparkSession, root: str) -> DataFrame:
    """Per document: secrets by kind and where they stand."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return docs.select("doc_id", span_digest(train(docs)).alias("d")).select("doc_id", "d.*")
