"""Account matching: held-out accuracy and the shape of the scored pairs."""

from pyspark.sql import functions as F

from billfold.operators import matching
from billfold.plans import queries


def test_held_out_accuracy(spark, sf01):
    accounts = queries.clean_accounts(spark, sf01)
    labeled = matching.labeled_pairs(accounts).cache()
    train, held = matching.split_holdout(labeled)
    assert held.count() > 50
    model = matching.train(train)
    scored = matching.score(model, held).join(
        held.select(F.col("a_NIC").alias("id_a"), F.col("b_NIC").alias("id_b"), "label"), ["id_a", "id_b"]
    )
    accuracy = scored.select(F.avg((F.col("same_customer").cast("double") == F.col("label")).cast("double"))).first()[0]
    assert accuracy >= 0.85


def test_candidates_have_different_emails_and_linear_size(spark, sf01):
    accounts = queries.clean_accounts(spark, sf01)
    pairs = matching.candidate_pairs(accounts)
    assert pairs.where(F.col("a_EMAIL") == F.col("b_EMAIL")).count() == 0
    assert pairs.count() <= accounts.select("NIC").distinct().count()
    out = queries.account_match_model(spark, sf01)
    assert out.columns == ["id_a", "id_b", "email_a", "email_b", "score", "same_customer"]
    assert out.where((F.col("score") < 0) | (F.col("score") > 1)).count() == 0


def test_negative_pairs_need_no_lookup_of_the_other_account(spark, sf001):
    negatives = matching.labeled_pairs(queries.clean_accounts(spark, sf001)).where("label = 0")
    plan = negatives._jdf.queryExecution().optimizedPlan().toString()
    assert "Window" in plan and "Join" not in plan
    assert negatives.where("a_NIC is null or b_NIC is null or a_NIC = b_NIC").isEmpty() and not negatives.isEmpty()
