"""The quality classifier on held-out labels and on mixtures of known shares."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from billfold.llm import quality


def test_registered_scores_tell_held_out_texts_apart(spark, sf01):
    found = quality.quality_scores(spark, sf01)
    assert found.columns == ["doc_id", "held_out", "score", "predicted"]
    labels = spark.read.parquet(f"{sf01}/labels.parquet")
    rows = found.join(labels, "doc_id").where("held_out and quality is not null").collect()
    bad, good = ([r.predicted for r in rows if r.quality == q] for q in (0, 1))
    assert len(bad) > 5 and 1 - np.mean(bad) >= 0.8 and np.mean(good) >= 0.95
    assert found.count() == spark.read.parquet(f"{sf01}/documents.parquet").count()
    assert found.where("score not between 0 and 1 or score is null").count() == 0


@pytest.mark.parametrize("share", [0.3, 0.8])
def test_the_share_of_good_texts_is_found(share):
    rnd = np.random.default_rng(1)
    good = rnd.normal(1, 1, (4000, 3))
    mixed = np.concatenate([rnd.normal(1, 1, (int(8000 * share), 3)), rnd.normal(-2, 1, (8000 - int(8000 * share), 3))])
    scorer = quality.Scorer.fit(good, mixed)
    assert abs(scorer.good_share - share) < 0.06
    right = [(scorer.scores(rnd.normal(m, 1, (2000, 3))) >= 0.5) == y for m, y in ((1, True), (-2, False))]
    assert np.mean(right) > 0.98


def test_odd_texts_get_a_score_and_held_out_labels_change_nothing(spark):
    # Texts made up for the test: varied sentences are good, one repeated word isn't.
    rows = [(i, " ".join(f"word{(i * 7 + j * j) % 97}" for j in range(60)) + ".") for i in range(60)]
    rows += [(100 + i, f"BUY{i} " * 80) for i in range(40)] + [(200, None), (201, ""), (202, "x" * 2_000_000), (None, "a b"), (100, "BUY0 " * 80)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").withColumn("x", F.lit(1))
    labels = spark.createDataFrame([(i, 1) for i in range(60)] * 2 + [(None, 1)], "doc_id bigint, quality int")
    scorer = quality.train(docs, labels)
    scores = {r.doc_id: r.s for r in docs.select("doc_id", quality.quality(scorer).alias("s")).collect()}
    assert min(scores[i] for i in range(60)) > 0.5 > max(scores[100 + i] for i in range(40))
    assert all(0 <= s <= 1 for s in scores.values())
    turned = labels.withColumn("quality", F.when(quality.held_out(), 1 - F.col("quality")).otherwise(F.col("quality")))
    assert np.array_equal(quality.train(docs, turned).weights, scorer.weights)


def test_without_trusted_texts_all_scores_are_zero(spark):
    docs = spark.createDataFrame([(1, "a"), (2, None)], "doc_id bigint, text string")
    labels = spark.createDataFrame([], "doc_id bigint, quality int")
    for some in (docs, docs.limit(0)):
        scores = some.select(quality.quality(quality.train(some, labels))).collect()
        assert [r[0] for r in scores] == [0.0] * some.count()
