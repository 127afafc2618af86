"""Vectors and texts made up for the tests, against exact answers."""

import base64
import os

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from billfold.llm import byte_pairs, curve_search, vector_dedup

TABLE = "vec_id bigint, embedding array<float>, label int"


@pytest.fixture(scope="module")
def vectors(spark):
    rnd = np.random.default_rng(4)
    points = rnd.normal(size=(300, 8))
    points[100:160] = points[0] + rnd.normal(size=(60, 8)) * 0.12
    points[160:180] = points[1]
    rows = [(i, [float(x) for x in p.astype(np.float32)], i % 3 if i < 100 else 0) for i, p in enumerate(points)]
    odd = [(900, None, 0), (901, [0.0] * 8, 0), (902, [float("nan")] * 8, 0), (903, [1.0] * 7 + [None], 0), (904, rows[0][1], None), (905, [1.0], 0)]
    return spark.createDataFrame(rows + odd, TABLE).repartition(4).checkpoint(), rows


@pytest.mark.parametrize("block", [None, 20])
def test_links_match_all_pairs(vectors, monkeypatch, block):
    table, rows = vectors
    if block:
        # Tables are what a task compares at once: two blocks, never all vectors.
        matrix = vector_dedup.matrix

        def bounded(column, size):
            assert len(column) < 100 or not isinstance(column, pa.ChunkedArray)
            return matrix(column, size)

        monkeypatch.setattr(vector_dedup, "BLOCK", block)
        monkeypatch.setattr(vector_dedup, "ASKING", block)
        monkeypatch.setattr(vector_dedup, "matrix", bounded)
    unit = np.array([r[1] for r in rows])
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    label = np.array([r[2] for r in rows])
    near = (unit @ unit.T >= 0.98) & (label[:, None] == label)
    own = np.arange(len(rows))
    for _ in rows:
        own = np.array([own[n].min() for n in near])
    expected = {i: (int(near[i].sum()) - 1, int(own[i]), bool(own[i] == i)) for i in range(len(rows))}
    expected |= {i: (0, i, True) for i in range(900, 906)}
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in vector_dedup.link_vectors(table).collect()} == expected
    assert vector_dedup.link_vectors(table.limit(0)).count() == 0


def test_search_finds_nearly_all_neighbours(vectors, monkeypatch):
    monkeypatch.setattr(curve_search, "RANGE_ROWS", 40)
    table, rows = vectors
    points = np.array([r[1] for r in rows])
    found = curve_search.nearest_vectors(table, F.col("vec_id") % 10 == 0, k=5).collect()
    hits = 0
    for q in range(0, 300, 10):
        score = points @ points[q]
        others = [i for i in np.lexsort((np.arange(300), -score.round(9))) if i != q][:5]
        hits += len({r.vec_id for r in found if r.query_id == q} & {*others, *([904] if q == 0 else [])})
    assert hits >= 0.9 * 5 * 30
    assert len(found) == 5 * 30
    assert curve_search.nearest_vectors(table.limit(0), F.lit(True)).count() == 0


def test_ranks_and_scores_equal_all_pairs(spark, monkeypatch):
    """With one range a curve sees all vectors; many equal vectors, ties and small blocks change nothing."""
    monkeypatch.setattr(curve_search, "BLOCK_QUERIES", 10)
    rnd = np.random.default_rng(8)
    points = rnd.integers(-2, 3, size=(200, 6)).astype(float)
    points[50:120] = points[3]
    points[~points.any(axis=1)] = 1.0
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    table = spark.createDataFrame([*rows, *rows[:20], (7, [99.0] * 6), (None, [1.0] * 6)], "vec_id bigint, embedding array<double>").repartition(5)
    found = {}
    for r in curve_search.nearest_vectors(table, F.col("vec_id") % 3 == 0, k=4).collect():
        found.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    scores = points @ points.T
    assert found.keys() == set(range(0, 200, 3))
    for q, got in found.items():
        near = sorted((-scores[q, i], i) for i in range(200) if i != q)[:4]
        assert sorted(got) == [(rank, i, -s) for rank, (s, i) in enumerate(near, 1)]


def test_hilbert_neighbours_are_one_step_apart():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3), axis=-1).reshape(-1, 3)
    keys = curve_search.hilbert_keys(cells, 3)
    path = cells[np.argsort(keys)]
    assert sorted(keys) == list(range(512)) and (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


def test_tokens_equal_the_public_tokenizer_and_decode(spark):
    path = os.path.join(byte_pairs.tokenizer_folder(), byte_pairs.VOCABULARY)
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    public = tiktoken.Encoding("public", pat_str=byte_pairs.SPLIT, mergeable_ranks=ranks, special_tokens={})
    texts = ["the end", "", None, "Größe äöü 12345  \n\n x", "a" * 5000, "x" * 63 + " " + "=" * 64, "<|endoftext|> don't", "𝔘𝔫𝔦 🙂🙂   é"]
    table = spark.createDataFrame(list(enumerate(texts)), "i int, text string").withColumn("ids", byte_pairs.encode("text", path))
    for row in table.withColumn("back", byte_pairs.decode("ids", path)).collect():
        assert row.ids == public.encode_ordinary(row.text or "")
        assert bytes(row.back) == (row.text or "").encode()
