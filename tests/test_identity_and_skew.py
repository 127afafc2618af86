"""Master election, survivors, remapping and skew-aware joins on small made-up rows."""

import collections

import pytest
from pyspark.sql import functions as F

from billfold.operators import identity, parents, skew

# Made-up accounts: EMAIL, NIC, NOM
ACCOUNTS = [
    ("a@example.com", "10", "x"),
    ("a@example.com", "9", "x"),
    ("a@example.com", "11", "x"),
    ("a@example.com", "10", "x"),  # a repeated row
    ("b@example.com", "20", "y"),
    ("B@example.com", "21", "y"),
    (None, "30", "z"),
    ("", "31", "z"),
    ("null", "32", "z"),
    (" null ", "33", "z"),
    ("c@example.com", "40", "w"),
    ("d@example.com", "40", "v"),  # one id under two emails
]


def _accounts(spark):
    return spark.createDataFrame(ACCOUNTS, "EMAIL string, NIC string, NOM string")


def test_identity_map_and_masters(spark):
    acc = _accounts(spark)
    m = {(r["id"], r["email"]): r["master_id"] for r in identity.identity_map(acc).collect()}
    assert m[("10", "a@example.com")] == "9" and m[("11", "a@example.com")] == "9"
    assert m[("9", "a@example.com")] == "9"
    assert m[("30", "")] == "30" and m[("31", "")] == "30"
    assert m[("32", "null")] == "32"
    assert m[("20", "b@example.com")] == "20" and m[("21", "B@example.com")] == "21"
    assert m[("40", "c@example.com")] == "40" and m[("40", "d@example.com")] == "40"
    assert len(m) == 11
    masters = {r["email"]: r["master_id"] for r in identity.email_masters(acc).collect()}
    assert all(masters[e] == master for (_, e), master in m.items())


def test_survivors_one_row_per_group_and_rerun_is_stable(spark):
    acc = _accounts(spark)
    once = identity.survivors(acc)
    rows = once.collect()
    assert len(rows) == 8
    assert {r["NIC"] for r in rows} == {"9", "20", "21", "30", "32", "33", "40"}
    assert collections.Counter(identity.survivors(once).collect()) == collections.Counter(rows)


def test_blank_and_normalized_groups(spark):
    acc = _accounts(spark)
    blanks = {r["NIC"] for r in identity.survivors(acc, group_cols=identity.blank_separate_group()).collect()}
    assert {"30", "31", "32", "33"} <= blanks
    norm = identity.survivors(acc, group_cols=identity.normalized_group()).collect()
    assert "21" not in {r["NIC"] for r in norm}  # B@ and b@ merge


def test_conflicts(spark):
    rows = identity.id_conflicts(_accounts(spark)).collect()
    assert [(r["id"], r["n_groups"], r["emails"]) for r in rows] == [("40", 2, ["c@example.com", "d@example.com"])]


def _skewed(spark):
    # Made-up skewed facts: key "hot" holds most rows, with NULL keys and unknown keys.
    rows = [("hot", i) for i in range(400)] + [(f"k{i % 7}", i) for i in range(50)] + [(None, 1), ("nobody", 2)]
    left = spark.createDataFrame(rows, "key string, v int")
    right = spark.createDataFrame([("hot", "H"), ("k1", "A"), ("k2", "B"), ("k2", "B2")], "key string, w string")
    return left, right


def test_salted_join_equals_plain_join(spark):
    left, right = _skewed(spark)
    hot = spark.createDataFrame([("hot",)], "key string")
    for how in ["inner", "left", "left_semi", "left_anti"]:
        salted = collections.Counter(tuple(r) for r in skew.salted_join(left, right, "key", how, hot=hot, buckets=8).collect())
        plain = collections.Counter(tuple(r) for r in left.join(right, "key", how).collect())
        assert salted == plain, how


def test_salted_join_spreads_a_hot_key(spark):
    left, right = _skewed(spark)
    saved = {k: spark.conf.get(k) for k in ("spark.sql.adaptive.enabled", "spark.sql.autoBroadcastJoinThreshold")}
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = skew.salted_join(left, right, "key", "inner", hot=skew.hot_keys(left, "key", top_k=1), buckets=8)
        tasks = joined.where(F.col("key") == "hot").select(F.spark_partition_id().alias("p")).distinct().count()
        plain = left.join(right, "key").where(F.col("key") == "hot").select(F.spark_partition_id()).distinct().count()
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)
    assert plain == 1
    assert tasks > 1


def test_hot_keys_is_bounded(spark):
    left, _ = _skewed(spark)
    hot = skew.hot_keys(left, "key", top_k=3).collect()
    assert len(hot) == 3 and hot[0]["key"] == "hot"


def test_parent_checks(spark):
    lines = spark.createDataFrame([("1", "100"), ("2", "100"), ("3", "777"), ("3", "777"), ("4", None)], "CLE string, P string")
    orders = spark.createDataFrame([("100",), ("100",), ("101",)], "K string")
    kept = sorted(tuple(r) for r in parents.with_parent(lines, orders, "P", "K").collect())
    assert kept == [("1", "100"), ("2", "100")]
    orphans = sorted(parents.orphans(lines, orders, "t", "CLE", "P", "K").select("line_key").collect())
    assert [r[0] for r in orphans] == ["3", "3", "4"]


def test_lines_stay_in_place_while_few_keys_lack_a_parent(spark, monkeypatch):
    lines = spark.createDataFrame([("1", "100"), ("1", "100"), ("3", "777"), ("4", None)], "CLE string, P string")
    orders = spark.createDataFrame([("100",), ("100",), (None,)], "K string")
    saved = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        kept = parents.with_parent(lines, orders, "P", "K")
        assert "hashpartitioning" not in kept._jdf.queryExecution().executedPlan().toString()
        assert [tuple(r) for r in kept.collect()] == [("1", "100")] * 2
        monkeypatch.setattr(parents, "FEW_KEYS", 0)
        many = parents.with_parent(lines, orders, "P", "K")
        assert "hashpartitioning" in many._jdf.queryExecution().executedPlan().toString()
        assert [tuple(r) for r in many.collect()] == [("1", "100")] * 2
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", saved)


@pytest.mark.parametrize("few", [parents.FEW_KEYS, 0])
def test_lines_with_and_without_parent_share_the_missing_keys(spark, monkeypatch, few):
    monkeypatch.setattr(parents, "FEW_KEYS", few)
    lines = spark.createDataFrame([("1", "100"), ("1", "100"), ("3", "777"), ("3", "777"), ("4", None)], "CLE string, P string")
    orders = spark.createDataFrame([("100",), ("100",), (None,)], "K string")
    missing = parents.missing_keys(lines, orders, "P", "K")
    assert [r["P"] for r in missing.keys.collect()] == ["777"] and missing.few == (few > 0)
    for given in (None, missing):
        kept = parents.with_parent(lines, orders, "P", "K", given)
        rest = parents.without_parent(lines, orders, "P", "K", given)
        assert kept.columns == rest.columns == lines.columns
        assert [tuple(r) for r in kept.collect()] == [("1", "100")] * 2
        assert sorted(map(str, (tuple(r) for r in rest.collect()))) == ["('3', '777')", "('3', '777')", "('4', None)"]


def test_business_order_goes_before_the_id_rule(spark):
    # Made-up accounts of one email with creation dates; the oldest should win.
    rows = [("a@x", "9", "2015-01-01"), ("a@x", "10", "2012-05-01"), ("a@x", "11", None)]
    acc = spark.createDataFrame(rows, "EMAIL string, NIC string, DATE_CREATION string")
    oldest = [F.coalesce(F.col("DATE_CREATION"), F.lit("9999"))]
    assert identity.email_masters(acc, order_by=oldest).first()["master_id"] == "10"
    assert {r["master_id"] for r in identity.identity_map(acc, order_by=oldest).collect()} == {"10"}
    assert identity.survivors(acc, order_by=oldest).first()["NIC"] == "10"
    assert identity.email_masters(acc).first()["master_id"] == "9"
