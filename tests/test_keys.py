"""Key rules: the truth table of both rules, cleaning laws and the quarantine."""

import pytest
from pyspark.sql import functions as F

from billfold.functions.keys import LITERAL, NUMERIC, decimal_cents, export_timestamp, literal_key, numeric_key
from billfold.operators import cleaning

# value, numeric rule keeps, literal rule keeps
TRUTH = [
    (None, False, False),
    ("null", False, False),
    ("0", False, False),
    ("00", False, True),
    ("0.0", False, True),
    ("-0", False, True),
    (" 0", False, True),
    ("0 ", False, True),
    ("", False, True),
    ("NULL", False, True),
    ("ab12-x", False, True),
    ("7", True, True),
    ("007", True, True),
    ("0.5", True, True),
    (" 42 ", True, True),
    ("3000000000", True, True),
    ("+5", True, True),
    (".5", True, True),
    ("1e5", False, True),
    ("PAY00000000042", False, True),
]


def test_rule_truth_table(spark):
    df = spark.createDataFrame([(v,) for v, _, _ in TRUTH], "v string")
    got = {r["v"]: (r["n"], r["l"]) for r in df.select("v", numeric_key("v").alias("n"), literal_key("v").alias("l")).collect()}
    for value, numeric, literal in TRUTH:
        assert got[value] == (numeric, literal), value


def test_clean_is_idempotent_and_partitions_the_input(spark):
    rows = [(v, w) for v, _, _ in TRUTH for w, _, _ in TRUTH[:6]]
    rows += rows[:5]  # repeated rows stay repeated
    df = spark.createDataFrame(rows, "a string, b string")
    keys = [("a", NUMERIC), ("b", LITERAL)]
    kept = cleaning.clean(df, keys)
    dropped = cleaning.rejected(df, keys)
    assert kept.count() + dropped.count() == df.count()
    assert sorted(cleaning.clean(kept, keys).collect()) == sorted(kept.collect())
    assert kept.where(~numeric_key("a") | ~literal_key("b")).count() == 0


def test_quarantine_lists_failed_columns_in_column_order(spark):
    df = spark.createDataFrame([("x", "0", "7"), ("1", None, "null"), ("2", "3", "4")], "z string, a string, b string")
    q = cleaning.quarantine(df, "t", [("b", NUMERIC), ("a", NUMERIC)]).collect()
    assert len(q) == 2
    by_z = {r["record"]["z"]: r for r in q}
    assert by_z["x"]["failed_columns"] == ["a"]
    assert by_z["1"]["failed_columns"] == ["a", "b"]
    assert by_z["1"]["record"] == {"z": "1", "a": None, "b": "null"}


def test_rejected_rows_complement_cleaning_on_real_tables(spark, odd):
    from billfold.plans import queries

    rejected = queries.rejected_key_rows(spark, odd)
    counts = {r["table_name"]: r for r in queries.clean_counts(spark, odd).collect()}
    per_table = {r["table_name"]: r["count"] for r in rejected.groupBy("table_name").count().collect()}
    for name, row in counts.items():
        assert per_table.get(name, 0) + row["rows_kept"] == row["rows_in"]


@pytest.mark.parametrize(
    "text,cents", [("12.34", 1234), ("-0.10", -10), ("7", 700), ("abc", None), (None, None), ("1.005", 101)]
)
def test_decimal_cents(spark, text, cents):
    df = spark.createDataFrame([(text,)], "v string")
    assert df.select(decimal_cents("v").alias("c")).first()["c"] == cents


def test_export_timestamp_is_zone_independent(spark):
    df = spark.createDataFrame(
        [("2016-03-27 01:30:00", "2016-03-27 03:30:00"), ("0000-00-00 00:00:00", "2016-01-01 00:00:00"),
         ("2016-01-01", "2016-01-01 00:00:00")],
        "a string, b string",
    )
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Europe/Paris")
        rows = df.select((export_timestamp("b") - export_timestamp("a")).alias("d")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert [r["d"] for r in rows] == [7200, None, None]


def test_cleaning_filters_reach_the_parquet_scan(spark, sf001):
    from billfold.plans import queries

    plan = queries.clean_accounts(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(NIC)" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_key_columns_keep_text_identity(spark):
    df = spark.createDataFrame([("007",), ("7",)], "NIC string")
    assert sorted(r["NIC"] for r in cleaning.clean(df, [("NIC", NUMERIC)]).collect()) == ["007", "7"]
    assert df.select(F.countDistinct("NIC")).first()[0] == 2
