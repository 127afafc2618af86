"""Rearrange texts so that a model learns to fill in a missing middle.

Two cuts between tokens split a text into prefix, middle and suffix, and the parts are put in
another order behind the marks ``<P>``, ``<S>`` and ``<M>``.  A token is a word with the white
space before it, or the white space at the end.  Hashes of the document's id choose the cuts
and the form, so every run gives the same result:

* ``plain``: the text as it is; always so for texts that are empty or hold one of the marks.
* ``psm``: ``<P>`` prefix ``<S>`` suffix ``<M>`` middle.
* ``spm``: ``<S>`` suffix ``<P>`` prefix ``<M>`` middle.

All texts of a batch are moved at once.  An array holds, where a part begins, how much further its
bytes move than those before; its running sum is every byte's own shift, by which the bytes
are scattered to their new places.  Restoring finds the marks and gathers the bytes back.

NULL texts count as empty.  Rows are treated one by one, so repeated ids and rows change nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from billfold.llm.texts import SOLID

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
#: Percent of texts to rearrange, percent of those that begin with the suffix, and the seed of all choices.
RATE, SUFFIX_FIRST, SEED = 50, 80, 42
#: Bytes whose shifts are held at a time.
STRETCH = 1 << 20
#: Bytes of text that are moved at a time.
PART = 8 << 20

ARRANGED = (
    StructType().add("n_tokens", LongType()).add("prefix_chars", LongType())
    .add("middle_chars", LongType()).add("output", StringType())
)


def _bytes_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes in one array, and where each text begins; the last value is the end."""
    texts = texts.cast(pa.large_string()).fill_null("")
    bounds = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)[bounds[0] : bounds[-1]]
    return data, bounds - bounds[0]


def _texts_of(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.StringArray.from_buffers(len(bounds) - 1, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data))


def shifted(begins: np.ndarray, shifts: np.ndarray, size: int) -> Iterator[tuple[slice, np.ndarray]]:
    """Stretches of ``size`` bytes, each with its bytes' new places.

    The part that begins at ``begins[i]`` moves by ``shifts[i]``.  Of parts that begin at
    the same byte, all but the last are empty.
    """
    jumps, carried = np.diff(shifts, prepend=0), 0
    for a in range(0, size, STRETCH):
        b = min(a + STRETCH, size)
        lo, hi = np.searchsorted(begins, (a, b))
        steps = np.zeros(b - a, dtype=np.int64)
        np.add.at(steps, begins[lo:hi] - a, jumps[lo:hi])
        steps[0] += carried
        shift = np.cumsum(steps)
        carried = shift[-1]
        yield slice(a, b), shift + np.arange(a, b)


def _side_by_side(*columns: np.ndarray) -> np.ndarray:
    return np.stack(columns, axis=1).ravel()


def token_ends(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Where tokens end: after each word, and at the end of each text."""
    solid = SOLID[data]
    last = np.append(solid[:-1] & ~solid[1:], False)[: len(data)]
    last[bounds[1:][np.diff(bounds) > 0] - 1] = True
    return np.flatnonzero(last) + 1


def arrange(data: np.ndarray, bounds: np.ndarray, cuts: tuple[np.ndarray, np.ndarray], form: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and bounds of the texts in the given forms, cut at the given bytes."""
    begin, end, (first, second) = bounds[:-1], bounds[1:], cuts
    prefix, middle, suffix = first - begin, second - first, end - second
    marked, psm = form != "plain", form == "psm"
    new = np.append(0, np.cumsum(end - begin + 9 * marked))
    prefix_at = new[:-1] + np.where(marked, np.where(psm, 3, 6 + suffix), 0)
    suffix_at = new[:-1] + np.where(marked, np.where(psm, 6 + prefix, 3), prefix + middle)
    middle_at = new[:-1] + prefix + np.where(marked, 9 + suffix, 0)
    out = np.empty(new[-1], dtype=np.uint8)
    shifts = _side_by_side(prefix_at - begin, middle_at - first, suffix_at - second)
    for part, places in shifted(_side_by_side(begin, first, second), shifts, len(data)):
        out[places] = data[part]
    for mark, at in ((PREFIX, prefix_at), (SUFFIX, suffix_at), (MIDDLE, middle_at)):
        out[at[marked, None] - 3 + np.arange(3)] = np.frombuffer(mark, dtype=np.uint8)
    return out, new


def restore(data: np.ndarray, bounds: np.ndarray, form: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and bounds of the texts that ``arrange`` was given."""
    begin, end = bounds[:-1], bounds[1:]
    marked = np.flatnonzero(form != "plain")
    marks = np.flatnonzero((data[:-2] == ord("<")) & (data[2:] == ord(">")))
    marks = marks[np.isin(data[marks + 1], [m[1] for m in (PREFIX, SUFFIX, MIDDLE)])]
    text = np.searchsorted(bounds, marks, side="right") - 1
    marks = marks[(form[text] != "plain") & (marks + 3 <= end[text])]
    if len(marks) != 3 * len(marked):
        raise ValueError("a rearranged text must hold each mark once")
    one, two, three = marks.reshape(-1, 3).T
    psm = form[marked] == "psm"
    sources = [begin.copy(), end.copy(), end.copy()]  # of prefix, middle and suffix
    sizes = [end - begin, np.zeros_like(begin), np.zeros_like(begin)]
    early, late = (one + 3, two - one - 3), (two + 3, three - two - 3)
    for part, at, size in (
        (0, np.where(psm, early[0], late[0]), np.where(psm, early[1], late[1])),
        (1, three + 3, end[marked] - three - 3),
        (2, np.where(psm, late[0], early[0]), np.where(psm, late[1], early[1])),
    ):
        sources[part][marked], sizes[part][marked] = at, size
    new = np.append(0, np.cumsum(sum(sizes)))
    begins = [new[:-1], new[:-1] + sizes[0], new[:-1] + sizes[0] + sizes[1]]
    out = np.empty(new[-1], dtype=np.uint8)
    shifts = _side_by_side(*(s - b for s, b in zip(sources, begins, strict=True)))
    for part, places in shifted(_side_by_side(*begins), shifts, len(out)):
        out[part] = data[places]
    return out, new


def _characters(data: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Code points of each stretch; stretches are in order and don't overlap."""
    full = ends > begins
    counts = np.zeros(len(begins), dtype=np.int64)
    if full.any():
        first = np.append((data & 0xC0) != 0x80, False)
        counts[full] = np.add.reduceat(first, _side_by_side(begins[full], ends[full]), dtype=np.int64)[::2]
    return counts


def _in_parts(work: Callable[..., pa.Array], texts: pa.Array, *more: pa.Array) -> pa.Array:
    """What ``work`` makes of a batch, given about ``PART`` bytes of text at a time."""
    part = np.cumsum(pc.binary_length(texts).fill_null(0)) // PART
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(texts)]
    return pa.concat_arrays([work(*(c.slice(a, b - a) for c in (texts, *more))) for a, b in pairwise(cuts)])


def _arrange_texts(texts: pa.Array, one: pa.Array, two: pa.Array, forms: pa.Array) -> pa.Array:
    data, bounds = _bytes_of(texts)
    form = np.array(forms.to_pylist(), dtype=object)
    ends = token_ends(data, bounds)
    before = np.searchsorted(ends, bounds, side="right")
    tokens = np.diff(before)
    units = np.sort(np.stack([h.to_numpy() % (tokens + 1) for h in (one, two)]), axis=0)
    places = np.append(ends, 0)
    cuts = tuple(np.where(u > 0, places[before[:-1] + u - 1], bounds[:-1]) for u in units)
    output = _texts_of(*arrange(data, bounds, cuts, form))
    plain = form == "plain"
    chars = [_characters(data, a, b) for a, b in ((bounds[:-1], cuts[0]), cuts)]
    return pa.StructArray.from_arrays(
        [pa.array(tokens, pa.int64()), *(pa.array(c, pa.int64(), mask=plain) for c in chars), output],
        ["n_tokens", "prefix_chars", "middle_chars", "output"],
    )


def _restore_texts(texts: pa.Array, forms: pa.Array) -> pa.Array:
    return _texts_of(*restore(*_bytes_of(texts), np.array(forms.to_pylist(), dtype=object)))


@F.arrow_udf(ARRANGED)
def _arranged(texts: pa.Array, one: pa.Array, two: pa.Array, forms: pa.Array) -> pa.Array:
    return _in_parts(_arrange_texts, texts, one, two, forms)


@F.arrow_udf(StringType())
def _restored(texts: pa.Array, forms: pa.Array) -> pa.Array:
    return _in_parts(_restore_texts, texts, forms)


def arrangement(
    text: Column | str = "text", doc_id: Column | str = "doc_id",
    rate: int = RATE, suffix_first: int = SUFFIX_FIRST, seed: int = SEED,
) -> tuple[Column, Column]:
    """The form of a text, and a struct of its tokens, its prefix's and middle's length, and the output."""
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    doc_id = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    name = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    chance = [F.conv(F.substring(name, 1 + 8 * i, 8), 16, 10).cast("bigint") for i in range(4)]
    holds_mark = F.contains(text, F.lit("<P>")) | F.contains(text, F.lit("<S>")) | F.contains(text, F.lit("<M>"))
    form = (
        F.when((text == "") | holds_mark | (chance[2] % 100 >= rate), "plain")
        .when(chance[3] % 100 < suffix_first, "spm").otherwise("psm")
    )
    return form, _arranged(text, chance[0], chance[1], form)


def restored(output: Column | str, form: Column | str) -> Column:
    """The text that was rearranged to ``output``."""
    return _restored(output, form)


def fill_in_middle(docs: DataFrame, **options: int) -> DataFrame:
    """``docs`` with ``text`` rearranged; all rows and columns stay."""
    return docs.withColumn("text", arrangement(**options)[1]["output"])


def arranged_documents(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its tokens, form and parts, and digests of the output and of the text restored from it."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    form, parts = arrangement()
    found = docs.select("doc_id", form.alias("form"), parts.alias("a"))
    digests = [F.sha2(F.col("a.output"), 256), F.sha2(restored("a.output", "form"), 256)]
    return found.select(
        "doc_id", F.col("a.n_tokens").alias("n"), "form", "a.prefix_chars", "a.middle_chars",
        digests[0].alias("output_sha256"), digests[1].alias("restored_sha256"),
    )
