"""Learned account matching: is a pair of accounts with different emails one customer?

Exact email grouping misses customers who used several addresses.  This module scores
candidate pairs with a logistic regression trained on pairs whose answer is known
from the data itself:

* positives: a duplicate account paired with its email group's master (same login
  email, non-blank), which the consolidation already treats as one customer;
* negatives: each account paired with its neighbour in a hash-ordered bucket, i.e.
  two accounts drawn at random, almost never the same person.

Candidates are accounts sharing a person block (names and postcode, normalized) but
not an email; each is paired with its block's anchor (smallest id), so the number of
pairs grows with the number of accounts, never with the square of a block.  Features
compare names, address, phone, organisation and creation dates; they never look at
the email, which defines the labels.  All features are built-in expressions; training
is Spark ML's distributed logistic regression.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from billfold.operators.identity import election_order, is_blank_email
from billfold.operators.skew import salted_join

COMPARED = ["NIC", "EMAIL", "NOM", "PRENOM", "ZIP", "VILLE", "PAYS", "LANGUE", "TELEPHONE", "ORGANISATION",
            "DATE_CREATION", "FORKEDFROMNIC"]
FEATURES = [
    "nom_distance", "prenom_distance", "same_zip", "same_ville", "same_pays", "same_langue", "same_phone",
    "same_organisation", "created_years_apart", "fork_link",
]
NEGATIVE_BUCKETS = 1024


def _norm(c: Column) -> Column:
    return F.lower(F.trim(c))


def _distance(a: Column, b: Column) -> Column:
    """Levenshtein distance of the normalized texts over the longer length (1 if missing)."""
    a, b = _norm(a), _norm(b)
    d = F.levenshtein(a, b) / F.greatest(F.length(a), F.length(b), F.lit(1))
    return F.coalesce(d.cast("double"), F.lit(1.0))


def _same(a: Column, b: Column) -> Column:
    return F.coalesce((_norm(a) == _norm(b)).cast("double"), F.lit(0.0))


def pair_features(pairs: DataFrame) -> DataFrame:
    """Add the feature columns to pairs holding ``a_<col>`` and ``b_<col>`` columns."""
    def a(c: str) -> Column:
        return F.col(f"a_{c}")

    def b(c: str) -> Column:
        return F.col(f"b_{c}")

    def created(c: Column) -> Column:
        return F.try_to_timestamp(c, F.lit("yyyy-MM-dd HH:mm:ss"))

    years = F.abs(F.datediff(created(a("DATE_CREATION")), created(b("DATE_CREATION")))) / F.lit(365.0)
    return pairs.select(
        "*",
        _distance(a("NOM"), b("NOM")).alias("nom_distance"),
        _distance(a("PRENOM"), b("PRENOM")).alias("prenom_distance"),
        _same(a("ZIP"), b("ZIP")).alias("same_zip"),
        _same(a("VILLE"), b("VILLE")).alias("same_ville"),
        _same(a("PAYS"), b("PAYS")).alias("same_pays"),
        _same(a("LANGUE"), b("LANGUE")).alias("same_langue"),
        _same(a("TELEPHONE"), b("TELEPHONE")).alias("same_phone"),
        _same(a("ORGANISATION"), b("ORGANISATION")).alias("same_organisation"),
        F.coalesce(F.least(years, F.lit(10.0)), F.lit(10.0)).cast("double").alias("created_years_apart"),
        F.coalesce(
            ((a("FORKEDFROMNIC") == b("NIC")) | (b("FORKEDFROMNIC") == a("NIC"))).cast("double"), F.lit(0.0)
        ).alias("fork_link"),
    )


def _sides(accounts: DataFrame, prefix: str) -> DataFrame:
    return accounts.select(*[F.col(c).alias(f"{prefix}_{c}") for c in COMPARED])


def _one_row_per_id(accounts: DataFrame) -> DataFrame:
    """One deterministic row per account id (the smallest row)."""
    best = F.min(F.struct(*[F.col(c) for c in COMPARED])).alias("__r")
    return accounts.groupBy("NIC").agg(best).select(*[F.col(f"__r.{c}").alias(c) for c in COMPARED])


def _star_pairs(accounts: DataFrame, block: list[Column]) -> DataFrame:
    """Each account paired with its block's anchor (smallest id), anchors excluded."""
    keyed = accounts.select(F.struct(*block).alias("__block"), *COMPARED).where(F.col("__block").isNotNull())
    anchors = keyed.groupBy("__block").agg(F.min(election_order("NIC")).alias("__a")).select(
        "__block", F.col("__a.id").alias("__anchor")
    )
    members = salted_join(keyed, anchors, "__block").where(F.col("NIC") != F.col("__anchor"))
    anchor_rows = _sides(accounts, "b").withColumnRenamed("b_NIC", "__anchor")
    left = members.select("__anchor", *[F.col(c).alias(f"a_{c}") for c in COMPARED])
    return salted_join(left, anchor_rows, "__anchor").withColumnRenamed("__anchor", "b_NIC")


def labeled_pairs(accounts: DataFrame) -> DataFrame:
    """Pairs with a known answer (``label`` 1.0 or 0.0) built from the accounts."""
    accounts = _one_row_per_id(accounts)
    with_email = accounts.where(~is_blank_email("EMAIL"))
    positives = _star_pairs(with_email, [F.col("EMAIL")]).withColumn("label", F.lit(1.0))
    bucket = F.pmod(F.xxhash64("NIC"), F.lit(NEGATIVE_BUCKETS))
    order = Window.partitionBy("__bucket").orderBy(F.xxhash64("NIC", F.lit("pair")), "NIC")
    # The window brings the neighbour's whole row, so no join has to look it up.
    neighbours = accounts.withColumn("__bucket", bucket).withColumn("__next", F.lead(F.struct(*COMPARED)).over(order))
    negatives = neighbours.where(F.col("__next.NIC").isNotNull()).select(
        *[F.col(c).alias(f"a_{c}") for c in COMPARED], *[F.col(f"__next.{c}").alias(f"b_{c}") for c in COMPARED]
    )
    negatives = negatives.where(
        F.coalesce(_norm(F.col("a_EMAIL")) != _norm(F.col("b_EMAIL")), F.lit(True))
    ).withColumn("label", F.lit(0.0))
    return positives.unionByName(negatives)


def candidate_pairs(accounts: DataFrame) -> DataFrame:
    """Accounts sharing normalized names and postcode but not the email, paired with the block anchor."""
    accounts = _one_row_per_id(accounts)
    usable = accounts.where(
        F.col("NOM").isNotNull() & F.col("PRENOM").isNotNull() & F.col("ZIP").isNotNull() & ~is_blank_email("EMAIL")
    )
    pairs = _star_pairs(usable, [_norm(F.col("NOM")), _norm(F.col("PRENOM")), F.trim(F.col("ZIP"))])
    return pairs.where(F.col("a_EMAIL") != F.col("b_EMAIL"))


def train(labeled: DataFrame, reg_param: float = 0.01) -> PipelineModel:
    """Fit the assembler and logistic regression on ``labeled`` pairs."""
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param, maxIter=50),
    ])
    return pipeline.fit(pair_features(labeled))


def score(model: PipelineModel, pairs: DataFrame) -> DataFrame:
    """``id_a``, ``id_b``, ``email_a``, ``email_b``, ``score`` (probability) and ``same_customer``.

    The learned weights are applied as a built-in expression (the logistic function of
    the linear form), so scoring runs in generated code and ships no model object.
    """
    regression = model.stages[-1]
    linear = F.lit(float(regression.intercept))
    for name, weight in zip(FEATURES, regression.coefficients.toArray()):
        linear = linear + F.lit(float(weight)) * F.col(name)
    p = F.lit(1.0) / (F.lit(1.0) + F.exp(-linear))
    return pair_features(pairs).select(
        F.col("a_NIC").alias("id_a"), F.col("b_NIC").alias("id_b"),
        F.col("a_EMAIL").alias("email_a"), F.col("b_EMAIL").alias("email_b"),
        p.alias("score"), (p >= 0.5).alias("same_customer"),
    )


def split_holdout(labeled: DataFrame, share: int = 5) -> tuple[DataFrame, DataFrame]:
    """Deterministic train / held-out split: one pair in ``share`` is held out."""
    held = F.pmod(F.xxhash64("a_NIC", "b_NIC"), F.lit(share)) == 0
    return labeled.where(~held), labeled.where(held)
