"""Join documents whose word n-grams overlap, with a matrix of tokens and document groups.

A document's set holds the names of its distinct word shingles.  Two documents link when
``100 * |A & B| >= threshold * |A | B|``.  No link is lost, and no pair is listed twice:

1. Sets that can link differ in few shingles.  Split into more parts than that, they have
   parts in common, so documents that share the name of a large part form candidate groups.
   Only their texts are compared.
2. A group's documents are sorted so that similar ones stand together, in runs of
   ``RUN``.  A matrix tells which shingles each run contains.  A document's shingles select
   rows of it; their sum bounds the overlap with any member of a run, and only runs that can
   reach the threshold are opened and compared exactly.
3. Common passages may chain unlike documents into groups beyond ``BLOCK_BYTES``.  Of a set
   that links, at least ``threshold`` percent of the shingles stand in other sets of its group
   too.  Documents that share less leave the group, and the rest is grouped anew while that helps.
4. Groups that stay so large are spread over blocks.  A few of their documents visit every
   block and tie it to the rest.  Those left outside the main set are then split into blocks
   too, and each of these is compared with every block: a task holds two blocks at most.

Documents with equal sets are joined to the smallest id first, and only that one is compared.
NULL or empty texts have no shingles and link with nothing.  Rows that share a ``doc_id``
or have none count as one document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from billfold.llm.occurrences import BLOCK_ENTRIES, NO_ID, EntriesOf, dealt, doc_group, group_of, groups_for, id_key, sharing, stars
from billfold.llm.storage import stored
from billfold.llm.texts import mix, window_names, word_names
from billfold.operators.graph import connected_components

#: Documents whose shingles share a column of the matrix.
RUN = 32
#: Text of one candidate group that a task compares at once.
BLOCK_BYTES = 4 << 20
#: Documents of a large group that visit all of its blocks.
VISITORS = 64
#: Sizes of sets grow by this factor from one band to the next.
BAND = 1.2
#: Bits that tell most documents apart from some chosen ones, and bits in a row of them: 1 MB in all.
MARKS, MARKS_IN_ROW = 1 << 23, 1 << 15


def shingles(data: bytes, size: int) -> np.ndarray:
    """Sorted names of the distinct windows of ``size`` lower-cased words; all words if there are fewer."""
    words = word_names(data.lower())
    return np.unique(window_names(words, min(size, len(words)))) if len(words) else words


def set_name(names: np.ndarray) -> int:
    """A name of the whole set."""
    return int(mix(mix(names).sum(dtype=np.uint64, keepdims=True)).view(np.int64)[0])


def part_names(names: np.ndarray, threshold: int) -> np.ndarray:
    """Names of the set's parts; sets that can link have at least one in common.

    Linked sets of at most s shingles differ in at most ``2 s (100 - t) / (100 + t)`` of
    them.  A band of sizes is split into half as many parts again, so linked sets have a third
    of them in common, and a set enters each band that the larger set of a pair may have.
    Under any order of the parts, the last one in common is not among the first third of either
    set.  So the smallest parts, which unlike texts share by chance, need no name.  The few sets
    with so many empty parts that a pair might have only those in common also give the shingles
    of which linked sets share one.
    """
    n = len(names)
    if not n:
        return names
    out = []
    first, last = (int(np.ceil(np.log(x) / np.log(BAND) - 1e-9)) for x in (n, max(n, n * 100 // threshold)))
    for band in range(first, last + 1):
        differ = int(2 * BAND**band * (100 - threshold) / (100 + threshold) + 1e-6)
        common = 3 + differ // 2
        parts = differ + common
        part = (names >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)
        starts = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
        empty = parts - len(starts)
        salt = mix(part[starts] * np.uint64(1 << 12) + np.uint64(band + 1))
        by_size = np.argsort(np.diff(np.append(starts, n)), kind="stable")
        out.append(mix(np.add.reduceat(mix(names), starts) ^ salt)[by_size[max(0, common - 1 - empty) :]])
        if empty >= common:
            out.append(mix(names[: n - (n * threshold + 99) // 100 + 1] ^ np.uint64(band + 1)))
    return np.concatenate(out)


def link_sets(sets: list[np.ndarray], asks: np.ndarray, threshold: int) -> np.ndarray:
    """A label per set, equal for sets that links connect; of each pair, one set must ask."""
    order = np.argsort([s[0] for s in sets], kind="stable")
    sizes = np.array([len(sets[i]) for i in order])
    ends = np.append(0, np.cumsum(sizes))
    vocabulary, tokens = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True)
    run = np.arange(len(sets)) // RUN
    matrix = np.zeros((len(vocabulary), run[-1] + 1), dtype=bool)
    matrix[tokens, np.repeat(run, sizes)] = True
    label = np.arange(len(sets))
    asked = np.zeros(len(vocabulary), dtype=bool)
    for q in np.flatnonzero(asks[order]):
        own = tokens[ends[q] : ends[q + 1]]
        asked[own] = True
        for g in np.flatnonzero(100 * matrix[own].sum(axis=0) >= threshold * len(own)):
            a, b = g * RUN, min(g * RUN + RUN, len(sets))
            if (label[a:b] == label[q]).all():
                continue
            common = np.add.reduceat(asked[tokens[ends[a] : ends[b]]], ends[a:b] - ends[a], dtype=np.int64)
            near = 100 * common >= threshold * (sizes[a:b] + len(own) - common)
            for other in np.unique(label[a:b][near]):
                label[label == other] = label[q]
        asked[own] = False
    out = np.empty(len(sets), dtype=np.int64)
    out[order] = label
    return out


def _linker(size: int, threshold: int) -> Callable[[pa.Table], pa.Table]:
    def link(table: pa.Table) -> pa.Table:
        found: list[tuple[np.ndarray, np.ndarray]] = []
        table = table.sort_by("family")
        family = table["family"].to_numpy()
        cuts = np.flatnonzero(np.append(True, family[1:] != family[:-1]))
        for a, b in zip(cuts, np.append(cuts[1:], len(family)), strict=True):
            rows = table.slice(a, b - a)
            keys = rows["doc_key"].to_numpy()
            sets = [shingles(t, size) for t in rows["text"].cast(pa.binary()).to_pylist()]
            label = link_sets(sets, rows["asks"].to_numpy(), threshold)
            found.append((keys, keys[label_heads(label)]))
        u, v = (np.concatenate(x) for x in zip(*found, strict=True))
        u, v = stars(u, v)
        return pa.table({"u": u[u != v], "v": v[u != v]})

    return link


def label_heads(label: np.ndarray) -> np.ndarray:
    """For each item, the position of the first item with its label."""
    _, first, group = np.unique(label, return_index=True, return_inverse=True)
    return first[group]


def _sets(docs: DataFrame, size: int) -> DataFrame:
    """Per row its document key, the size of its set and a name of the whole set."""

    def summed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingles(t or b"", size) for t in batch.column(1).cast(pa.binary()).to_pylist()]
            yield pa.record_batch([batch.column(0), pa.array([len(s) for s in sets], pa.int64()), pa.array([set_name(s) for s in sets], pa.int64())], ["doc_key", "n_shingles", "set_name"])

    return docs.mapInArrow(summed, "doc_key bigint, n_shingles bigint, set_name bigint")


#: Stands for several sets of one task that share a shingle.
SEVERAL = 0
SHINGLES = "part bigint, names binary, sets binary, sizes binary"


def _shingle_rows(sets: dict[int, np.ndarray], groups: int) -> pa.RecordBatch:
    """One row per group of names with the shingles that fall there, set by set.

    A shingle that several of these sets share leaves once.  A row without names tells how
    many such shingles each set has.
    """
    keys = np.array([*sets, SEVERAL], dtype=np.int64)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets.values()])
    names = np.concatenate([*sets.values()])
    order = np.argsort(names)
    names, owner = names[order], owner[order]
    head = np.append(True, names[1:] != names[:-1])
    common = ~(head & np.append(head[1:], True))
    known = np.bincount(owner[common], minlength=len(keys)).astype(np.int32)
    names, owner = names[head], np.where(common, len(sets), owner)[head]
    place = group_of(names, groups) * len(keys) + owner
    order = np.argsort(place, kind="stable")
    low, place = names[order].astype(np.uint32), place[order]
    # Pieces: the shingles of one set in one group.
    piece = np.flatnonzero(np.append(True, place[1:] != place[:-1]))
    sizes = np.diff(np.append(piece, len(place))).astype(np.int32)
    group, owner = np.divmod(place[piece], len(keys))
    cuts = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
    out: dict[str, list] = {"part": [int(keys.view(np.uint64)[0] % np.uint64(groups))], "names": [None], "sets": [keys.tobytes()], "sizes": [known.tobytes()]}
    for a, b in zip(cuts, np.append(cuts[1:], len(piece)), strict=True):
        out["part"].append(int(group[a]))
        out["names"].append(low[piece[a] : piece[b - 1] + sizes[b - 1]].tobytes())
        out["sets"].append(keys[owner[a:b]].tobytes())
        out["sizes"].append(sizes[a:b].tobytes())
    types = {"part": pa.int64(), "names": pa.binary(), "sets": pa.binary(), "sizes": pa.binary()}
    return pa.record_batch({k: pa.array(v, types[k]) for k, v in out.items()})


def _compare_shingles(table: pa.Table, groups: int) -> pa.Table:
    """How many shingles of each set other sets have too, for one group of names; dealt to groups of sets."""
    rows = table.to_pylist()

    def column(name: str, kind: type, named: bool) -> np.ndarray:
        return np.frombuffer(b"".join(r[name] for r in rows if (r["names"] is not None) == named), dtype=kind)

    keys, owner = np.unique(column("sets", np.int64, True), return_inverse=True)
    owner = np.repeat(owner, column("sizes", np.int32, True)).astype(np.uint64)
    # Copies of a set in other tasks bring the same pairs.
    pairs = np.unique(column("names", np.uint32, True).astype(np.uint64) << np.uint64(32) | owner)
    same = np.diff(pairs >> np.uint64(32)) == 0
    shared = (np.append(False, same) | np.append(same, False))[: len(pairs)]
    found = np.bincount((pairs[shared] & np.uint64(0xFFFFFFFF)).astype(np.int64), minlength=len(keys))
    keys, found = np.append(keys, column("sets", np.int64, False)), np.append(found, column("sizes", np.int32, False))
    some = (found > 0) & (keys != SEVERAL)
    keys, found = keys[some], found[some].astype(np.int32)
    part = doc_group(keys, groups)
    out = [(int(part[at[0]]), k.tobytes(), n.tobytes()) for at, (k, n) in dealt(part, [keys, found])]
    return pa.table({k: pa.array([r[i] for r in out], t) for i, (k, t) in enumerate({"part": pa.int64(), "sets": pa.binary(), "sizes": pa.binary()}.items())})


def _sum_counts(table: pa.Table) -> pa.Table:
    sets, sizes = (np.frombuffer(b"".join(table[c].to_pylist()), dtype=t) for c, t in (("sets", np.int64), ("sizes", np.int32)))
    keys, owner = np.unique(sets, return_inverse=True)
    return pa.table({"set_name": keys, "shared": np.bincount(owner, sizes, len(keys)).astype(np.int64)})


def shared_shingles(texts: DataFrame, size: int, groups: int) -> DataFrame:
    """Per ``set_name`` how many of its shingles other sets have too, as ``shared``.

    ``texts`` has a ``text`` and a ``scope``; only texts of the same scope count as others.
    Shingles are told apart by 32 bits within their group of names, and copies of a set may
    count a shingle twice: a count may be too high, but never too low.
    """

    def scatter(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets: dict[int, np.ndarray] = {}
        held = 0
        for batch in batches:
            scopes = mix(batch.column(1).to_numpy(zero_copy_only=False).view(np.uint64))
            for text, scope in zip(batch.column(0).cast(pa.binary()).to_pylist(), scopes, strict=True):
                names = shingles(text or b"", size)
                if len(names) and (key := set_name(names)) not in sets:
                    sets[key] = names ^ scope
                    held += len(names)
                if held >= BLOCK_ENTRIES:
                    yield _shingle_rows(sets, groups)
                    sets, held = {}, 0
        if sets:
            yield _shingle_rows(sets, groups)

    def compare(table: pa.Table) -> pa.Table:
        return _compare_shingles(table, groups)

    counts = texts.select("text", "scope").mapInArrow(scatter, SHINGLES).groupBy("part").applyInArrow(compare, "part bigint, sets binary, sizes binary")
    return counts.groupBy("part").applyInArrow(_sum_counts, "set_name bigint, shared bigint")


def _components(edges: DataFrame) -> DataFrame:
    nodes = edges.select(F.col("u").alias("k")).union(edges.select("v")).distinct()
    return connected_components(nodes, edges)


def maybe_among(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """``rows`` with ``maybe``: false only where ``keys`` lacks the ``doc_key``.

    The answer comes from a small bitmap, so the texts of all other documents need no shuffle.
    """
    place = F.pmod(F.xxhash64("doc_key"), F.lit(MARKS))
    row, bit = F.floor(place / MARKS_IN_ROW), place % MARKS_IN_ROW
    marks = keys.groupBy(row.alias("marks_row")).agg(F.bitmap_construct_agg(bit).alias("marks"))
    byte = F.conv(F.hex(F.substring("marks", (F.floor(bit / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    found = rows.withColumn("marks_row", row).join(F.broadcast(marks), "marks_row", "left")
    return found.withColumn("maybe", F.coalesce(F.getbit(byte, (bit % 8).cast("int")) == 1, F.lit(False))).drop("marks_row", "marks")


def _families(texts: DataFrame, sizes: DataFrame, parts: EntriesOf) -> DataFrame:
    """The rows of ``texts`` to compare, with the size ``n`` of their set, their group and its number of blocks.

    A group has several of the documents in ``sizes`` that share the names of parts.
    """
    alike = stored(sharing(texts.select("doc_key", "text"), parts, groups_for(texts)).distinct())
    found = stored(_components(alike).select(F.col("k").alias("doc_key"), F.col("component").alias("family")).join(sizes, "doc_key"))
    # A shingle takes about as many bytes as the text that it adds.
    weight = found.groupBy("family").agg(F.ceil(F.sum("n") * 8 / BLOCK_BYTES).alias("n_blocks"), F.count(F.lit(1)).alias("n_docs"))
    found = stored(found.join(weight.where("n_docs > 1").drop("n_docs"), "family"))
    chosen = maybe_among(texts.select("doc_key", "text"), found).where("maybe")
    return stored(chosen.join(found, "doc_key").select("doc_key", "text", "n", "family", "n_blocks"))


def jaccard_components(docs: DataFrame, size: int = 5, threshold: int = 80) -> DataFrame:
    """Per row of ``docs``: ``doc_key``, ``n_shingles`` and ``component``, the smallest linked key."""
    texts = docs.select(id_key().alias("doc_key"), "text")
    sets = stored(_sets(texts, size))
    firsts = sets.where("n_shingles > 0").groupBy("set_name").agg(F.min("doc_key").alias("first"), F.max("n_shingles").alias("n"))

    def parts(data: bytes) -> tuple[np.ndarray, np.ndarray]:
        names = part_names(shingles(data, size), threshold)
        return names, np.zeros(len(names), dtype=np.int64)

    def able(rows: DataFrame) -> DataFrame:
        """Those of ``rows`` that can link within their group."""
        shared = shared_shingles(rows.select("text", F.col("family").alias("scope")), size, groups_for(rows))
        found = firsts.join(shared, "set_name").where(100 * F.col("shared") >= threshold * F.col("n"))
        return stored(rows.join(found.select(F.col("first").alias("doc_key")).distinct(), "doc_key", "left_semi"))

    sizes = firsts.groupBy(F.col("first").alias("doc_key")).agg(F.max("n").alias("n"))
    members = _families(texts, sizes, parts)
    large, before = members.where("n_blocks > 1"), None
    while (n := large.count()) and n != before:
        members = stored(members.where("n_blocks = 1").unionByName(_families(able(large), sizes, parts)))
        large, before = members.where("n_blocks > 1"), n
    n_units = max(1, (members.agg(F.sum("n")).first()[0] or 0) * 8 // BLOCK_BYTES)

    link = _linker(size, threshold)
    block = F.when(F.col("n_blocks") == 1, F.pmod(F.xxhash64("family"), F.lit(n_units))).otherwise(F.xxhash64("family", "block"))

    def linked(rows: DataFrame) -> DataFrame:
        return rows.select(block.alias("unit"), "family", "doc_key", "text", "asks").groupBy("unit").applyInArrow(link, "u bigint, v bigint")

    own = members.withColumn("block", F.pmod(F.xxhash64("doc_key"), "n_blocks"))
    every_block = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("n_blocks") - 1)).alias("block")
    by_chance = Window.partitionBy("family").orderBy(F.xxhash64("doc_key"), "doc_key")
    visitors = large.withColumn("rank", F.row_number().over(by_chance)).where(F.col("rank") <= VISITORS)
    visits = visitors.select(*members.columns, every_block).where(F.col("block") != F.pmod(F.xxhash64("doc_key"), "n_blocks"))
    edges = stored(linked(own.unionByName(visits).withColumn("asks", F.lit(True))))

    if n:
        labels = large.select("doc_key", "family").join(_components(edges).withColumnRenamed("k", "doc_key"), "doc_key", "left")
        labels = labels.select("doc_key", "family", F.coalesce("component", "doc_key").alias("component"))
        counts = labels.groupBy("family", "component").count()
        main = counts.groupBy("family").agg(F.max_by("component", F.struct("count", "component")).alias("main"))
        outside = labels.join(main, "family").where("component != main").select("doc_key")
        asking = stored(large.join(outside, "doc_key", "left_semi"))
        askers = asking.groupBy("family").agg(F.ceil(F.sum("n") * 8 / BLOCK_BYTES).alias("n_askers"))
        every_asker = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("n_askers") - 1))
        pair = F.col("asker") * F.col("n_blocks") + F.col("block")
        asking = asking.join(askers, "family").withColumn("asker", F.pmod(F.xxhash64("doc_key"), "n_askers"))
        asking = asking.select(*members.columns, "asker", every_block).withColumn("block", pair).withColumn("asks", F.lit(True)).drop("asker")
        asked = own.where("n_blocks > 1").join(askers, "family").withColumn("asker", every_asker).withColumn("block", pair)
        asked = asked.select(*members.columns, "block", F.lit(False).alias("asks"))
        edges = edges.union(stored(linked(asking.unionByName(asked))))

    # Differing texts under one id are one document.
    several = sets.where("n_shingles > 0").groupBy("doc_key").agg(F.min("set_name").alias("a"), F.max("set_name").alias("b")).where("a != b")
    tied = sets.join(several.select("doc_key"), "doc_key").join(firsts.select("set_name", "first"), "set_name").select("doc_key", "first")
    merged = _components(edges.union(tied)).select(F.col("k").alias("first"), "component")
    return (
        sets.join(firsts.select("set_name", "first"), "set_name", "left")
        .join(merged, "first", "left")
        .select("doc_key", "n_shingles", F.when(F.col("n_shingles") > 0, F.coalesce("component", "first")).otherwise(F.col("doc_key")).alias("component"))
    )


def keep_one_of_each_group(docs: DataFrame, size: int = 5, threshold: int = 80) -> DataFrame:
    """``docs`` with only the smallest id of each set of linked documents; all columns stay."""
    found = jaccard_components(docs, size, threshold)
    gone = found.groupBy("doc_key").agg(F.min("component").alias("component")).where("component != doc_key")
    gone = stored(gone.select("doc_key"))
    rows = docs.select(id_key().alias("doc_key"), F.struct("*").alias("row"))
    rows = maybe_among(rows, gone)
    kept = rows.where("maybe").join(gone, "doc_key", "left_anti")
    return rows.where(~F.col("maybe")).select("row.*").unionByName(kept.select("row.*"))


def near_duplicate_components(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its distinct 4-word shingles and the smallest document that links reach."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    found = jaccard_components(docs, size=4, threshold=85)
    doc_id, component = (F.nullif(F.col(c), F.lit(NO_ID)) for c in ("doc_key", "component"))
    return found.select(doc_id.alias("doc_id"), "n_shingles", component.alias("component_id"))
