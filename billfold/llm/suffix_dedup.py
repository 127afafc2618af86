"""Remove byte strings that repeat anywhere in a corpus, by refining buckets of suffixes.

Two suffixes that agree in their first ``WIDTH`` bytes are told from those that do not by
bucket-pointer refinement: suffixes fall into buckets by their first q bytes, and a bucket's
members are split by the bucket identifiers that their suffixes have at later offsets.
Identifiers of q bytes give those of 2q, and so on up to ``WIDTH``.  An identifier is a 64-bit name of
the bytes, so that tasks agree on it without a common sort.

Sorting every suffix of a large corpus would be far too much work, so three steps narrow it:

1. Of each string of ``WIDTH`` bytes, the q-gram with the smallest name stands for it.
   Neighbouring strings mostly share it; such a run of strings is a region.
2. Regions that occur twice as a whole are settled.  In a bucket with one kind of region
   nothing else can repeat.
3. Only where a bucket holds different regions are single strings named and compared.

Texts are read as UTF-8, matches never cross documents, and every byte within a repeated
string is removed, its first place included.  NULL counts as empty.  Rows that share a
``doc_id`` or have none count as one document.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from billfold.llm.occurrences import PACKED, blocks, doc_group, entries_in, group_of, groups_for, id_key, later_places, merged_runs, packed_rows, repeated_runs
from billfold.llm.texts import BYTE_NAMES, mix, window_names

#: Bytes of a string that must not repeat, and of the grams that open the buckets.
WIDTH, GRAM = 200, 64
#: Starts that are handled at once in a long text.
PIECE = 1 << 20
#: What is known of a region: it is a later copy, it has copies, its bucket has other regions.
COPY, COPIED, MIXED = 1, 2, 4
DIGEST = StructType().add("n_bytes", LongType()).add("n_removed", LongType()).add("n_spans", LongType()).add("kept_sha256", StringType())


def _least(values: np.ndarray, size: int) -> np.ndarray:
    """The least value of each window of ``size``, by doubling."""
    out, s = values, 1
    for bit in bin(size)[3:]:
        out, s = np.minimum(out[:-s], out[s:]), 2 * s
        if bit == "1":
            out, s = np.minimum(out[:-1], values[s:]), s + 1
    return out


def regions(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bucket, name and place of each region; a place is ``start * 256 + strings - 1``."""
    found = [(np.empty(0, np.uint64),) * 2 + (np.empty(0, np.int64),)]
    for at in range(0, len(data) - WIDTH + 1, PIECE):
        codes = BYTE_NAMES[np.frombuffer(data[at : at + PIECE + WIDTH - 1], dtype=np.uint8)]
        grams, strings = mix(window_names(codes, GRAM)), mix(window_names(codes, WIDTH))
        low = np.uint64(2 * PIECE - 1)
        chosen = _least(grams & ~low | np.arange(len(grams), dtype=np.uint64), WIDTH - GRAM + 1) & low
        first = np.flatnonzero(np.append(True, chosen[1:] != chosen[:-1]))
        last = np.append(first[1:], len(chosen)) - 1
        name = mix(strings[first] ^ mix(strings[last] + (last - first).astype(np.uint64)))
        found.append((grams[chosen[first].astype(np.int64)], name, (at + first) * 256 + last - first))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def _kinds(buckets: np.ndarray, names: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which entries share their bucket with another region, and each bucket's least and greatest region."""
    order = np.lexsort((names, buckets))
    b, n = buckets[order], names[order]
    head = np.append(True, b[1:] != b[:-1])[: len(b)]
    group = np.cumsum(head) - 1
    mixed = np.zeros(len(b), dtype=bool)
    mixed[order] = np.bincount(group, weights=n != n[head][group])[group] > 0 if len(b) else False
    # A bucket has several regions exactly if these two differ, also when many tasks' ends are put together.
    tail = np.append(head[1:], True)[: len(b)]
    return mixed, order[head | tail & mixed[order]]


def _region_flags(docs: DataFrame, groups: int) -> DataFrame:
    """Per document with repeats: settled intervals, and places whose strings are still open."""

    def flags(keys: np.ndarray, places: np.ndarray, flag: int) -> pa.RecordBatch:
        return packed_rows(doc_group(keys, groups), keys, places * 8 + flag)

    def scatter(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def entries(data: bytes) -> tuple[np.ndarray, np.ndarray]:
            bucket, name, place = regions(data)
            return np.stack([bucket, name], axis=1), place

        for names, keys, places in blocks(batches, entries):
            bucket, name = names[:, 0].copy(), names[:, 1].copy()
            later, copied = later_places(name, keys, places)
            yield flags(keys[later], places[later], COPY)
            first = copied & ~later
            yield flags(keys[first], places[first], COPIED)
            bucket, name, keys, places = bucket[~later], name[~later], keys[~later], places[~later]
            yield packed_rows(group_of(name, groups), keys, places * 8, name)
            mixed, ends = _kinds(bucket, name)
            yield flags(keys[mixed], places[mixed], MIXED)
            ends.sort()
            # Bucket and region side by side: what meets in a group is compared by both.
            pairs = packed_rows(group_of(bucket[ends], groups), keys[ends], places[ends] * 8 + MIXED, np.stack([bucket[ends], name[ends]], axis=1))
            yield pairs

    def compare(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        out = [entries_in([r for r in rows if r["names"] is None])]
        rows = [r for r in rows if r["names"] is not None]
        wide = [len(r["names"]) > len(r["docs"]) for r in rows]
        single = [r for r, w in zip(rows, wide, strict=True) if not w]
        keys, places = entries_in(single)
        later, copied = later_places(np.frombuffer(b"".join(r["names"] for r in single), np.uint64), keys, places)
        out += [(keys[later], places[later] + COPY), (keys[copied & ~later], places[copied & ~later] + COPIED)]
        double = [r for r, w in zip(rows, wide, strict=True) if w]
        keys, places = entries_in(double)
        pairs = np.frombuffer(b"".join(r["names"] for r in double), np.uint64).reshape(-1, 2)
        mixed, _ = _kinds(pairs[:, 0], pairs[:, 1])
        out.append((keys[mixed], places[mixed]))
        keys, places = (np.concatenate(x) for x in zip(*out, strict=True))
        order = np.lexsort((places, keys))
        return pa.Table.from_batches([packed_rows(doc_group(keys[order], groups), keys[order], places[order])])

    def merge(table: pa.Table) -> pa.Table:
        keys, places = entries_in(table.to_pylist())
        order = np.lexsort((places, keys))
        keys, places, flag = keys[order], places[order] >> 3, places[order] & 7
        head = np.append(True, (keys[1:] != keys[:-1]) | (places[1:] != places[:-1]))[: len(keys)]
        flag = np.bitwise_or.reduceat(flag, np.flatnonzero(head)) if len(flag) else flag
        keys, starts, more = keys[head], places[head] >> 8, places[head] & 255
        settled, still = flag & (COPY | COPIED) > 0, flag & (COPY | MIXED) == MIXED
        runs = merged_runs(keys[settled], starts[settled], starts[settled] + more[settled] + WIDTH)
        opened = merged_runs(keys[still], starts[still], starts[still] + more[still] + 1)
        none = pa.nulls(len(runs), pa.list_(pa.int64())), pa.nulls(len(opened), pa.list_(pa.int64()))
        names = ["doc_key", "begins", "ends", "open_begins", "open_ends"]
        return pa.concat_tables([pa.table([*runs.columns, none[0], none[0]], names), pa.table([opened["doc_key"], none[1], none[1], *opened.columns[1:]], names)])

    schema = "doc_key bigint, begins array<bigint>, ends array<bigint>, open_begins array<bigint>, open_ends array<bigint>"
    found = docs.mapInArrow(scatter, PACKED).groupBy("part").applyInArrow(compare, PACKED)
    return found.groupBy("part").applyInArrow(merge, schema)


def _open_strings(data: bytes, begins: list[int], ends: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Names and starts of the strings that start in the given intervals."""
    names, starts = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
    for a, b in zip(begins, ends, strict=True):
        b = min(b, len(data) - WIDTH + 1)
        for at in range(a, b, PIECE):
            codes = BYTE_NAMES[np.frombuffer(data[at : min(at + PIECE, b) + WIDTH - 1], dtype=np.uint8)]
            names.append(mix(window_names(codes, WIDTH)))
            starts.append(np.arange(at, at + len(names[-1])))
    return np.concatenate(names), np.concatenate(starts)


def repeated_byte_runs(docs: DataFrame) -> DataFrame:
    """Per document with repeated strings: ``doc_key`` and lists of intervals, which may overlap.

    ``docs`` has the columns ``doc_key`` and ``text``.
    """
    groups = groups_for(docs)
    flags = _region_flags(docs, groups).checkpoint()
    still = flags.where("open_begins is not null").select("doc_key", "open_begins", "open_ends")
    opened = docs.join(still, "doc_key").select("doc_key", "text", "open_begins", "open_ends")
    strings = repeated_runs(opened, _open_strings, WIDTH, groups, everywhere=True)
    runs = flags.where("begins is not null").select("doc_key", "begins", "ends").unionByName(strings)
    return runs.groupBy("doc_key").agg(F.flatten(F.collect_list("begins")).alias("begins"), F.flatten(F.collect_list("ends")).alias("ends"))


@F.arrow_udf(DIGEST)
def _digest(text: pa.Array, begins: pa.Array, ends: pa.Array) -> pa.Array:
    out = []
    for t, a, b in zip(text.cast(pa.binary()).to_pylist(), begins.to_pylist(), ends.to_pylist(), strict=True):
        data, spans = t or b"", 0
        kept = data
        if a:
            gone = np.zeros(len(data) + 1, dtype=bool)
            for x, y in zip(a, b, strict=True):
                gone[x : min(y, len(data))] = True
            spans = int((gone[1:] < gone[:-1]).sum())
            kept = np.frombuffer(data, dtype=np.uint8)[~gone[:-1]].tobytes()
        out.append({"n_bytes": len(data), "n_removed": len(data) - len(kept), "n_spans": spans, "kept_sha256": hashlib.sha256(kept).hexdigest()})
    return pa.array(out, pa.struct({"n_bytes": pa.int64(), "n_removed": pa.int64(), "n_spans": pa.int64(), "kept_sha256": pa.string()}))


def repeated_bytes_digest(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its bytes, how many stand in repeated strings, and a digest of the rest."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", id_key().alias("doc_key"), "text")
    runs = repeated_byte_runs(docs.select("doc_key", "text"))
    return docs.join(runs, "doc_key", "left").select("doc_id", _digest("text", "begins", "ends").alias("d")).select("doc_id", "d.*")
