"""Encode texts as byte-pair tokens and decode them again, with recursive DuckDB queries.

A text is split into pieces by ``SPLIT``.  In each Spark task, the pieces not seen yet become
rows of one token per byte.  A recursive query joins neighbouring tokens with the
table of merges and contracts the leftmost pair of the lowest rank in each piece, until no
pair can merge.  Decoding joins tokens with the vocabulary and joins their bytes in order.

Ranks come from a vocabulary file of lines ``base64(token) rank``; no special tokens are
used.  NULL and empty texts have no tokens.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
from collections.abc import Iterable

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, LongType, StringType, StructType

VOCABULARY = "byte_bpe_multi_50k.tiktoken"
#: The split pattern that belongs to the vocabulary.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A query round makes one merge in each piece, so longer pieces (in bytes) are merged with a heap.
LONG = 64
#: Pieces that a task remembers, pieces of one query, and tokens decoded by one query.
REMEMBERED, PIECES, TOKENS = 600_000, 200_000, 500_000

# A row's place is 64 times its piece plus its position there; positions stay without gaps.
MERGE_SQL = """
WITH RECURSIVE state AS (
    SELECT place, token, true AS open FROM bytes
    UNION ALL
    SELECT s.place - coalesce((s.place > b.spot)::BIGINT, 0), CASE WHEN s.place = b.spot THEN b.made ELSE s.token END, b.spot IS NOT NULL
    FROM state s LEFT JOIN (
        SELECT piece, (piece << 6) + (least_pair & 63) AS spot, least_pair >> 6 AS made
        FROM (
            SELECT l.place >> 6 AS piece, min((m.made << 6) + (l.place & 63)) AS least_pair
            FROM state l JOIN state r ON r.place = l.place + 1 JOIN merges m ON m.pair = (l.token << 20) + r.token
            WHERE l.open AND r.open AND l.place >> 6 = r.place >> 6 GROUP BY 1
        )
    ) b ON b.piece = s.place >> 6
    WHERE s.open AND (b.spot IS NULL OR s.place <> b.spot + 1)
)
SELECT place >> 6 AS piece, token FROM state WHERE NOT open ORDER BY place
"""
DECODE_SQL = """
SELECT t.text, string_agg(v.bytes, '' ORDER BY t.place) AS bytes
FROM tokens t JOIN vocabulary v USING (token) GROUP BY t.text
"""


def tokenizer_folder() -> str:
    """The folder of vocabulary files that the environment names."""
    return os.environ["TOKENIZER_DIR"]


class BytePairs:
    """A vocabulary with its tables in an in-memory DuckDB database."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            self.ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
        pairs = {(self.ranks[t[:i]] << 20) + self.ranks[t[i:]]: r for t, r in self.ranks.items() for i in range(1, len(t)) if t[:i] in self.ranks and t[i:] in self.ranks}
        self.split = regex.compile(SPLIT)
        self.known: dict[str, bytes] = {}
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "400MB", "temp_directory": ""})
        merges = pa.table({"pair": np.fromiter(pairs, np.int64), "made": np.fromiter(pairs.values(), np.int64)})
        vocabulary = pa.table({"token": np.fromiter(self.ranks.values(), np.int64), "bytes": [t.hex() for t in self.ranks]})
        for name, table in (("merges", merges), ("vocabulary", vocabulary)):
            self.db.register("given", table)
            self.db.execute(f"CREATE TABLE {name} AS SELECT * FROM given")
        self.single = np.array([self.ranks[bytes([b])] for b in range(256)])

    def _merge(self, pieces: list[bytes]) -> list[np.ndarray]:
        """Tokens of each piece, by the recursive query."""
        sizes = [len(p) for p in pieces]
        ends = np.append(0, np.cumsum(sizes))
        codes = np.frombuffer(b"".join(pieces), dtype=np.uint8)
        piece = np.repeat(np.arange(len(pieces)), sizes)
        self.db.register("bytes", pa.table({"place": piece * LONG + np.arange(len(codes)) - ends[piece], "token": self.single[codes]}))
        found = self.db.execute(MERGE_SQL).fetchnumpy()
        return np.split(found["token"], np.searchsorted(found["piece"], np.arange(1, len(pieces))))

    def _merge_long(self, piece: bytes) -> list[int]:
        """The same for one long piece, with a heap of its pairs."""
        parts: list[bytes | None] = [piece[i : i + 1] for i in range(len(piece))]
        after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
        heap: list[tuple[int, int, bytes]] = []

        def offer(i: int) -> None:
            if i >= 0 and after[i] < len(parts) and (whole := parts[i] + parts[after[i]]) in self.ranks:
                heapq.heappush(heap, (self.ranks[whole], i, whole))

        for i in range(len(parts)):
            offer(i)
        while heap:
            _, i, whole = heapq.heappop(heap)
            if parts[i] is None or after[i] == len(parts) or parts[i] + parts[after[i]] != whole:
                continue
            gone = after[i]
            parts[i], parts[gone], after[i] = whole, None, after[gone]
            if after[i] < len(parts):
                before[after[i]] = i
            offer(before[i])
            offer(i)
        return [self.ranks[p] for p in parts if p is not None]

    def encode(self, texts: Iterable[str | None]) -> list[bytes]:
        """Tokens of each text as little-endian 32-bit integers."""
        split = [self.split.findall(t or "") for t in texts]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new = list({p for pieces in split for p in pieces if p not in self.known})
        raw = [p.encode() for p in new]
        short = [i for i, p in enumerate(raw) if len(p) <= LONG]
        for at in range(0, len(short), PIECES):
            part = short[at : at + PIECES]
            for i, tokens in zip(part, self._merge([raw[i] for i in part]), strict=True):
                self.known[new[i]] = tokens.astype("<u4").tobytes()
        for p, data in zip(new, raw, strict=True):
            if len(data) > LONG:
                self.known[p] = np.array(self._merge_long(data), dtype="<u4").tobytes()
        return [b"".join(map(self.known.__getitem__, pieces)) for pieces in split]

    def decode(self, texts: list[np.ndarray]) -> list[bytes]:
        """Bytes of each list of tokens; long lists are decoded in parts."""
        out: list[list[bytes]] = [[] for _ in texts]
        parts = [(i, t[a : a + TOKENS]) for i, t in enumerate(texts) for a in range(0, len(t), TOKENS)]
        while parts:
            size = np.cumsum([len(t) for _, t in parts])
            n = max(1, int(np.searchsorted(size, TOKENS, side="right")))
            now, parts = parts[:n], parts[n:]
            tokens = np.concatenate([t for _, t in now]).astype(np.int64)
            self.db.register("tokens", pa.table({"text": np.repeat(np.arange(n), [len(t) for _, t in now]), "place": np.arange(len(tokens)), "token": tokens}))
            for i, data in self.db.execute(DECODE_SQL + "ORDER BY t.text").fetchall():
                out[now[i][0]].append(bytes.fromhex(data))
        return [b"".join(x) for x in out]


_made: dict[str, BytePairs] = {}


def _pairs(path: str) -> BytePairs:
    """One vocabulary per worker process, kept for its next batches."""
    if path not in _made:
        _made[path] = BytePairs(path)
    return _made[path]


def encode(text: Column | str, path: str) -> Column:
    """Token ids of a text."""

    @F.arrow_udf(ArrayType(IntegerType()))
    def encoded(texts: pa.Array) -> pa.Array:
        return pa.array([np.frombuffer(x, "<u4").astype(np.int32) for x in _pairs(path).encode(texts.to_pylist())], pa.list_(pa.int32()))

    return encoded(text)


def decode(ids: Column | str, path: str) -> Column:
    """Bytes of a list of token ids; NULL counts as no ids."""

    @F.arrow_udf(BinaryType())
    def decoded(lists: pa.Array) -> pa.Array:
        return pa.array(_pairs(path).decode([np.array(x or [], dtype=np.int64) for x in lists.to_pylist()]), pa.binary())

    return decoded(ids)


def round_trip_digest(text: Column | str, path: str, texts_at_once: int = 2000) -> Column:
    """Tokens of a text, a digest of them, and a digest of what they decode to."""
    kind = StructType().add("n_tokens", LongType()).add("ids_sha256", StringType()).add("decoded_sha256", StringType())

    @F.arrow_udf(kind)
    def digest(texts: pa.Array) -> pa.Array:
        out = []
        for at in range(0, len(texts), texts_at_once):
            ids = _pairs(path).encode(texts[at : at + texts_at_once].to_pylist())
            back = _pairs(path).decode([np.frombuffer(x, "<u4") for x in ids])
            out += [{"n_tokens": len(a) // 4, "ids_sha256": hashlib.sha256(a).hexdigest(), "decoded_sha256": hashlib.sha256(b).hexdigest()} for a, b in zip(ids, back, strict=True)]
        return pa.array(out, pa.struct({"n_tokens": pa.int64(), "ids_sha256": pa.string(), "decoded_sha256": pa.string()}))

    return digest(text)


def encoded_documents(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Per document: its tokens, and digests of them and of the text they decode to."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    path = os.path.join(folder or tokenizer_folder(), VOCABULARY)
    return docs.select("doc_id", round_trip_digest("text", path).alias("d")).select("doc_id", "d.*")
