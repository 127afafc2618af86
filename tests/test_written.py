"""Queries that write their result, and joins whose keys are missing or hot."""

import glob
import os

from pyspark.sql import functions as F

from billfold.functions.keys import decimal_cents, numeric_key
from billfold.operators.skew import salted_join
from billfold.plans import queries, written
from billfold.plans.reference_sql import FORK_CHAIN_REMAP_SQL
from billfold.plans.tables import ACCOUNTS, INVOICES, PURCHASE_ORDERS
from billfold.sources.csv import COMMA_PIPE, COMMA_QUOTE, SEMICOLON_PIPE, read_csv, write_csv
from tests.compare import assert_same_rows


def _folders(spark, name):
    return set(glob.glob(f"{written.output_root(spark).removeprefix('file:')}/{name}_*"))


def _same(a, b):
    assert a.columns == b.columns and a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_facts_of_forked_accounts_move_to_the_root(spark, sf001, odd):
    for root in (sf001, odd):
        before = _folders(spark, "invoices_at_root")
        found = written.fork_chain_remap(spark, root)
        assert_same_rows(found, FORK_CHAIN_REMAP_SQL, root, ["accounts", "purchase_orders", "invoices"])
        (folder,) = _folders(spark, "invoices_at_root") - before
        invoices = found.where("table_name = 'invoices'")
        rows = read_csv(spark, folder, COMMA_QUOTE, lossless=True, drop_headers=False)
        assert rows.columns == INVOICES.columns
        _same(rows.selectExpr("CLEFACTURE", "NIC"), invoices.selectExpr("record_key CLEFACTURE", "root_id NIC"))


def test_circular_and_branching_forks_are_their_own_root(spark, tmp_path):
    """Accounts made up for the test: 3 -> 2 -> 1, 4 <-> 5 <- 6, and 7 with the parents 1 and 2, above 8."""
    links = [("1", None), ("2", "1"), ("3", "2"), ("3", "2"), ("4", "5"), ("5", "4"), ("6", "5"), ("7", "1"), ("7", "2"), ("8", "7"), ("9", "404")]
    for spec, rows in (
        (ACCOUNTS, [{"NIC": n, "FORKEDFROMNIC": p, "EMAIL": n} for n, p in links]),
        (PURCHASE_ORDERS, [{"NIC": str(n), "NICPROPRIO": "1", "CLECOMMANDE": str(100 + n)} for n in range(1, 11)]),
        (INVOICES, []),
    ):
        table = spark.createDataFrame([tuple(r.get(c) for c in spec.columns) for r in rows], ", ".join(f"{c} string" for c in spec.columns))
        table.write.parquet(f"{tmp_path}/{spec.name}.parquet")
    rows = written.fork_chain_remap(spark, str(tmp_path)).collect()
    assert {r.account_id: r.root_id for r in rows} == {"1": "1", "2": "1", "3": "1"} | {n: n for n in "456789"}
    assert len(rows) == 9 and all(r.master_id == r.account_id for r in rows)


def test_compaction_writes_one_ordered_file(spark, sf001):
    before = _folders(spark, "compacted")
    rows = written.compact_parts(spark, sf001).orderBy("line_no").collect()
    (folder,) = _folders(spark, "compacted") - before
    (part,) = glob.glob(os.path.join(folder, "part-*"))
    with open(part, newline="\n") as file:
        assert [r.line for r in rows] == file.read().split("\n")[:-1]


def test_lossless_files_keep_line_breaks_and_backslashes(spark, scratch):
    values = ["a\nb", "c\r\nd", "\\N", "\\", "\\n", "\\\\n", "", None, " x ", 'q"|;,', "\r"]
    table = spark.createDataFrame([(str(i), v) for i, v in enumerate(values)], "i string, v string")
    for i, dialect in enumerate((SEMICOLON_PIPE, COMMA_PIPE, COMMA_QUOTE)):
        write_csv(table, f"{scratch}/lossless{i}", dialect, lossless=True)
        back = read_csv(spark, f"{scratch}/lossless{i}", dialect, lossless=True)
        assert [r.v for r in back.orderBy(F.col("i").cast("int")).collect()] == values


def test_rows_without_a_key_are_spread(spark):
    left = spark.range(5_000).select(F.lit(None).cast("string").alias("k"), "id")
    right = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int")
    old = {k: spark.conf.get(k) for k in ("spark.sql.adaptive.enabled", "spark.sql.autoBroadcastJoinThreshold")}
    for k, v in zip(old, ("false", "-1"), strict=True):
        spark.conf.set(k, v)
    try:
        joined = salted_join(left.union(right), right, "k", "left").select("k", "v", F.spark_partition_id().alias("task"))
        rows = joined.rdd.map(lambda r: (r.task, r.k)).collect()
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)
    assert len(rows) == 5_002 and len({t for t, k in rows if k is None}) > 4


def test_odd_numbers(spark):
    row = spark.createDataFrame([("999999999999999999", "7\n")], "a string, b string").select(decimal_cents("a"), numeric_key("b")).first()
    assert row[0] is None and row[1] is False
