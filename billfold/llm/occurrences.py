"""Find strings that occur more than once in a corpus, by their names.

Every text yields (name, document, start) entries, one for each string to compare.  A
corpus has about as many of them as it has words or bytes, too many for a row each.  So
each task packs its entries into one row for each group of names; the rows are shuffled to
the groups, and numpy compares what meets there.  A string that a block holds many times
leaves it once: groups stay bounded however common a string is.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billfold.llm.texts import mix

#: Bytes of text for each group of names.
GROUP_BYTES = 8 << 20
#: Entries that a task holds before it packs them.
BLOCK_ENTRIES = 1 << 19
#: Rows whose texts are Python objects at a time.
FEW_ROWS = 256
#: Stands for a NULL document id, and sorts before all others.
NO_ID = -(1 << 63)

Entries = tuple[np.ndarray, np.ndarray, np.ndarray]
#: Gives a text's names and starts; further columns follow the text.
EntriesOf = Callable[..., tuple[np.ndarray, np.ndarray]]


def groups_for(docs: DataFrame, text: str = "text") -> int:
    """Number of groups of names, in proportion to the text of the corpus."""
    return max(1, ceil((docs.agg(F.sum(F.octet_length(text))).first()[0] or 0) / GROUP_BYTES))


def id_key(doc_id: str = "doc_id") -> Column:
    """A document id that joins also where it is NULL."""
    return F.coalesce(F.col(doc_id).cast("bigint"), F.lit(NO_ID))


def _planes(values: np.ndarray) -> bytes:
    """Small numbers byte by byte: mostly zeros, which the shuffle's codec removes."""
    return values.astype(np.int64).view(np.uint8).reshape(-1, 8).T.tobytes()


def _values(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, dtype=np.uint8).reshape(8, -1).T).view(np.int64).ravel()


def pack(docs: np.ndarray, starts: np.ndarray) -> tuple[bytes, bytes]:
    """Document ids as steps from entry to entry, starts as steps within their document."""
    before = np.append(0, np.where(docs[1:] == docs[:-1], starts[:-1], 0))[: len(starts)]
    return _planes(np.diff(docs, prepend=0)), _planes(starts - before)


def unpack(docs: bytes, starts: bytes) -> tuple[np.ndarray, np.ndarray]:
    keys, steps = np.cumsum(_values(docs)), _values(starts)
    head = np.append(True, keys[1:] != keys[:-1])[: len(keys)]
    total = np.cumsum(steps)
    return keys, total - (total - steps)[head][np.cumsum(head) - 1]


def blocks(batches: Iterable[pa.RecordBatch], entries_of: EntriesOf) -> Iterator[Entries]:
    """Names, document ids and starts of many texts at a time, in order of id and start."""
    held: list[tuple[int, np.ndarray, np.ndarray]] = []
    size = 0

    def joined() -> Entries:
        held.sort(key=lambda x: x[0])
        out = (
            np.concatenate([x[1] for x in held]),
            np.repeat(np.array([x[0] for x in held], dtype=np.int64), [len(x[1]) for x in held]),
            np.concatenate([x[2] for x in held]),
        )
        held.clear()
        return out

    for part in (b.slice(a, FEW_ROWS) for b in batches for a in range(0, b.num_rows, FEW_ROWS)):
        texts, more = part.column(1).cast(pa.binary()), part.columns[2:]
        for doc, text, *values in zip(*(c.to_pylist() for c in (part.column(0), texts, *more)), strict=True):
            names, starts = entries_of(text or b"", *values)
            if len(names):
                held.append((doc, names, starts))
                size += len(names)
            if size >= BLOCK_ENTRIES:
                yield joined()
                size = 0
    if held:
        yield joined()


def later_places(names: np.ndarray, docs: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Entries whose name also stands at an earlier place, and entries whose name has such others."""
    order = np.argsort(names)
    ordered = names[order]
    same = ordered[1:] == ordered[:-1]
    del ordered
    shared = np.zeros(len(names), dtype=bool)
    shared[1:] = same
    shared[:-1] |= same
    at = order[shared]
    later, repeated = np.zeros(len(names), dtype=bool), np.zeros(len(names), dtype=bool)
    if len(at):
        at = at[np.lexsort((starts[at], docs[at], names[at]))]
        head = np.append(True, names[at][1:] != names[at][:-1])
        group = np.cumsum(head) - 1
        first = at[head][group]
        other = (docs[at] != docs[first]) | (starts[at] != starts[first])
        later[at] = other
        repeated[at] = np.bincount(group, weights=other)[group] > 0
    return later, repeated


def dealt(group: np.ndarray, columns: list[np.ndarray]) -> Iterator[tuple[int, list[np.ndarray]]]:
    """The columns' values for each group, in their order."""
    order = np.argsort(group, kind="stable")
    group = group[order]
    cuts = np.flatnonzero(np.diff(group)) + 1
    for part in np.split(order, cuts) if len(order) else []:
        yield part, [c[part] for c in columns]


def group_of(names: np.ndarray, groups: int) -> np.ndarray:
    return ((names >> np.uint64(32)) * np.uint64(groups) >> np.uint64(32)).astype(np.int64)


def doc_group(docs: np.ndarray, groups: int) -> np.ndarray:
    return group_of(mix(docs.view(np.uint64)), groups)


PACKED = "part bigint, names binary, docs binary, starts binary"
RUNS = "doc_key bigint, begins array<bigint>, ends array<bigint>"


def packed_rows(group: np.ndarray, docs: np.ndarray, starts: np.ndarray, names: np.ndarray | None = None) -> pa.RecordBatch:
    out: dict[str, list] = {"part": [], "names": [], "docs": [], "starts": []}
    for at, (d, s) in dealt(group, [docs, starts]):
        out["part"].append(int(group[at[0]]))
        out["names"].append(None if names is None else names[at].tobytes())
        for name, packed in zip(("docs", "starts"), pack(d, s), strict=True):
            out[name].append(packed)
    types = {"part": pa.int64(), "names": pa.binary(), "docs": pa.binary(), "starts": pa.binary()}
    return pa.record_batch({k: pa.array(v, types[k]) for k, v in out.items()})


def entries_in(rows: list[dict]) -> tuple[np.ndarray, np.ndarray]:
    none = np.empty(0, dtype=np.int64)
    docs, starts = zip((none, none), *(unpack(r["docs"], r["starts"]) for r in rows), strict=True)
    return np.concatenate(docs), np.concatenate(starts)


def unpacked(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[np.ndarray | None, np.ndarray, np.ndarray]]:
    """Names, documents and starts of one packed row after another, so that a group is never held packed."""
    for batch in batches:
        for names, docs, starts in zip(*(batch.column(c) for c in ("names", "docs", "starts")), strict=True):
            yield np.frombuffer(names.as_py(), np.uint64) if names.is_valid else None, *unpack(docs.as_py(), starts.as_py())


def flattened(rows: list[tuple]) -> tuple[np.ndarray, np.ndarray]:
    """Documents and starts of unpacked rows; the list is emptied."""
    none = np.empty(0, dtype=np.int64)
    docs, starts = np.concatenate([none, *(r[1] for r in rows)]), np.concatenate([none, *(r[2] for r in rows)])
    rows.clear()
    return docs, starts


def merged_runs(docs: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> pa.Table:
    """One row per document with the union of its intervals; touching intervals become one."""
    order = np.lexsort((begins, docs))
    docs, begins, ends = docs[order], begins[order], ends[order]
    new_doc = np.append(True, docs[1:] != docs[:-1])[: len(docs)]
    # The furthest end so far within the document: documents are set apart by a large step.
    step = (np.cumsum(new_doc) - 1) * (int(ends.max(initial=0)) + 1)
    reach = np.maximum.accumulate(ends + step) - step
    head = new_doc | np.append(True, begins[1:] > reach[:-1])[: len(docs)]
    firsts = np.flatnonzero(head)
    lasts = np.append(firsts[1:], len(docs))[: len(firsts)] - 1
    offsets = np.append(np.flatnonzero(new_doc[firsts]), len(firsts)).astype(np.int32)
    lists = [pa.ListArray.from_arrays(pa.array(offsets), pa.array(v)) for v in (begins[firsts], reach[lasts])]
    return pa.table({"doc_key": pa.array(docs[new_doc]), "begins": lists[0], "ends": lists[1]})


def repeated_runs(docs: DataFrame, entries_of: EntriesOf, width: int, groups: int, everywhere: bool = False) -> DataFrame:
    """Intervals covered by strings of ``width`` items that also start at an earlier place.

    ``docs`` has a document key and a text; ``entries_of`` gives a text's names and starts.
    Places are ordered by document key, then start; ``everywhere`` also counts the first
    place of a repeated string.  Returns ``doc_key``, ``begins`` and ``ends`` for the
    documents that have such intervals.
    """

    def scatter(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for names, keys, starts in blocks(batches, entries_of):
            later, repeated = later_places(names, keys, starts)
            known = repeated if everywhere else later
            yield packed_rows(group_of(names[~later], groups), keys[~later], starts[~later], names[~later])
            yield packed_rows(doc_group(keys[known], groups), keys[known], starts[known])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, open_ = [], []
        for row in unpacked(batches):
            (known if row[0] is None else open_).append(row)
        names = np.concatenate([np.empty(0, np.uint64), *(r[0] for r in open_)])
        keys, starts = flattened(open_)
        found = later_places(names, keys, starts)[everywhere]
        del names
        keys, starts = flattened([*known, (None, keys[found], starts[found])])
        order = np.lexsort((starts, keys))
        keys, starts = keys[order], starts[order]
        yield packed_rows(doc_group(keys, groups), keys, starts)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, starts = flattened(list(unpacked(batches)))
        yield from merged_runs(keys, starts, starts + width).to_batches()

    packed = docs.mapInArrow(scatter, PACKED)
    found = packed.groupBy("part").applyInArrow(compare, PACKED)
    return found.groupBy("part").applyInArrow(merge, RUNS)


def stars(u: np.ndarray, v: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every node of the links u-v, and the smallest node of its connected set."""
    nodes, ends = np.unique(np.concatenate([u, v]), return_inverse=True)
    a, b = ends[: len(u)], ends[len(u) :]
    label = np.arange(len(nodes))
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        for side in (a, b, label[a], label[b]):
            np.minimum.at(new, side, low)
        new = new[new]
        if np.array_equal(new, label):
            return nodes, nodes[label]
        label = new


def sharing(docs: DataFrame, entries_of: EntriesOf, groups: int) -> DataFrame:
    """Links ``u``, ``v`` that connect all documents having a name in common.

    Documents are joined to the smallest one with the same name, never pair by pair.
    """

    def links(names: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The first entry of each name, and links from the other entries to it."""
        order = np.lexsort((keys, names))
        head = np.append(True, names[order][1:] != names[order][:-1])[: len(order)]
        first = order[head][np.cumsum(head) - 1]
        other = keys[order] != keys[first]
        return order[head], *stars(keys[order][other], keys[first][other])

    def scatter(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for names, keys, _ in blocks(batches, entries_of):
            first, u, v = links(names, keys)
            first.sort()
            yield packed_rows(group_of(names[first], groups), keys[first], np.zeros(len(first), np.int64), names[first])
            yield packed_rows(doc_group(v, groups), u, v)

    # Links take far less room than the texts behind them, so few groups of documents hold them.
    places = ceil(groups / 8)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, open_ = [], []
        for row in unpacked(batches):
            (known if row[0] is None else open_).append(row)
        names = np.concatenate([np.empty(0, np.uint64), *(r[0] for r in open_)])
        _, u, v = links(names, flattened(open_)[0])
        u, v = stars(*flattened([*known, (None, u, v)]))
        yield packed_rows(doc_group(u, places), u, v)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A document meets others in many groups of names; its links leave as one row."""
        u, v = stars(*flattened(list(unpacked(batches))))
        yield pa.record_batch({"u": u[u != v], "v": v[u != v]})

    found = docs.mapInArrow(scatter, PACKED).groupBy("part").applyInArrow(compare, PACKED)
    return found.groupBy("part").applyInArrow(merge, "u bigint, v bigint")
