"""Delivered exports: parsing by dialect, cleaning, merging in any order, and history."""

import csv
import glob
import itertools
import os
import tempfile

import pytest

from billfold.plans import deliveries as jobs
from billfold.plans.tables import ACCOUNTS, EXPORT_TABLES, PAYMENTS, REFUND_LINES, SPECS
from billfold.sources import deliveries
from billfold.sources.export_lines import HeaderMismatch
from billfold.streaming import records

REFUND_HEADER = ";".join(REFUND_LINES.columns)


def _lines(spark, rows):
    """Lines made up for the test: (delivery, table, file, line number, text)."""
    return spark.createDataFrame(rows, deliveries.LINES_SCHEMA)


def _refund_file(delivery, *lines, name="a.csv"):
    return [(delivery, "refund_lines", f"{delivery}/{name}", i, line) for i, line in enumerate([REFUND_HEADER, *lines], 1)]


def test_lines_are_parsed_in_their_tables_dialect(spark):
    account = ["x"] * len(ACCOUNTS.columns)
    account[ACCOUNTS.columns.index("NIC")] = "7"
    account[0] = "|a,||b|||"
    rows = _refund_file(
        1, "1;2;|a;||b||; c|; x ;;||", "", "1;2", "1;2;3;4;5;6;7", REFUND_HEADER, "0;2;a;b;c;d", ";2;a;b;c;d", "3;4;,;\\N;'\";#"
    ) + [(1, "accounts", "1/b.csv", 1, ",".join(account)), (1, "sales", "1/c.csv", 1, "1;2"), (1, "refunds", "1/d.csv", 2, None)]
    found = {(r["file_name"], r["line_no"]): (r["fault"], r["record"]) for r in deliveries.parsed(_lines(spark, rows)).collect()}
    assert found["1/a.csv", 2] == (None, dict(zip(REFUND_LINES.columns, ["1", "2", "a;|b|; c", " x ", None, None], strict=True)))
    assert [found["1/a.csv", i][0] for i in (3, 4, 5, 7, 8)] == ["malformed"] * 3 + ["rejected"] * 2
    assert ("1/a.csv", 1) not in found and ("1/a.csv", 6) not in found
    assert found["1/a.csv", 9][1] == dict(zip(REFUND_LINES.columns, ["3", "4", ",", "\\N", "'\"", "#"], strict=True))
    assert found["1/b.csv", 1][0] is None and found["1/b.csv", 1][1]["CLEEMAIL"] == "a,|b|"
    assert found["1/c.csv", 1] == ("unknown table", None) and found["1/d.csv", 2] == ("malformed", None)


def _nonzero(text):
    try:
        return text != "null" and float(text.strip(" ")) != 0
    except ValueError:
        return False


def test_cleaned_records_equal_a_plain_csv_parser(spark, sf01):
    """Compares whole rows with Python's csv module reading each line by itself."""
    expected = {}
    for r in jobs.delivered_lines(spark, sf01).collect():
        spec = SPECS[r["table_name"]]
        if r["line"] == spec.dialect.sep.join(spec.columns):
            continue
        fields = next(csv.reader([r["line"]], delimiter=spec.dialect.sep, quotechar="|"), [])
        if len(fields) == len(spec.columns):
            record = {c: f or None for c, f in zip(spec.columns, fields, strict=True)}
            tests = [_nonzero(record[c] or "") if rule == "numeric" else record[c] not in (None, "0", "null") for c, rule in spec.keys]
            if all(tests):
                expected[r["file_name"], r["line_no"]] = record
    found = jobs.clean_delivered_export(spark, sf01).collect()
    assert len(found) == len(expected) > 2000
    assert {(r["file_name"], r["line_no"]): r["record"] for r in found} == expected


def _write_folder(folder, tables):
    for spec in EXPORT_TABLES:
        os.makedirs(f"{folder}/{spec.name}")
        for i, lines in enumerate(tables.get(spec.name, [[]])):
            with open(f"{folder}/{spec.name}/part-{i}.csv", "w") as f:
                f.writelines(x + "\n" for x in [spec.dialect.sep.join(spec.columns), *lines])


def test_a_delivered_folder_becomes_one_file_a_table(spark):
    folder, output = tempfile.mkdtemp(prefix="run-"), tempfile.mkdtemp(prefix="run-")
    payment = ",".join(["|a,b|" if c == "PLAN" else "5" for c in PAYMENTS.columns])
    _write_folder(folder, {"refund_lines": [["1;2;a;b;c;d", "short"], ["0;2;a;b;c;d", "3;2;a;b;c;d"]], "payments": [[payment]]})
    kept = jobs.clean_delivery(spark, deliveries.read_delivery(spark, folder), output, "1")
    assert kept.count() == 3
    for spec in EXPORT_TABLES:
        (path,) = glob.glob(f"{output}/{spec.name}_1/*.csv")
        with open(path, newline="") as f:
            header, *rows = csv.reader(f)
        assert header == spec.columns
        assert len(rows) == {"refund_lines": 2, "payments": 1}.get(spec.name, 0)
    bad = spark.read.option("header", True).csv(f"{output}/malformed_lines_1").collect()
    assert [(os.path.basename(r["file_name"]), r["line_no"], r["line"]) for r in bad] == [("part-0.csv", "3", "short")]
    with pytest.raises(FileExistsError):
        jobs.clean_delivery(spark, deliveries.read_delivery(spark, folder), output, "1")


def test_a_wrong_header_stops_the_run_before_any_output(spark):
    output = tempfile.mkdtemp(prefix="run-")
    lines = _lines(spark, [*_refund_file(1, "1;2;a;b;c;d"), (1, "refunds", "1/r.csv", 1, "ID;NIC")])
    with pytest.raises(HeaderMismatch, match="1/r.csv"):
        jobs.clean_delivery(spark, lines, output, "1")
    assert os.listdir(output) == []


FIRST = _refund_file(1, "1;2;a;b;c;d", "3;2;e;b;c;d", "3;2;f;b;c;d", "bad")
SECOND = _refund_file(2, "1;2;a2;b;c;") + _refund_file(2, "1;2;a1;b;c;d", name="Z.csv")
THIRD = _refund_file(3, "5;2;g;b;c;d", "1;2;a2;b;c;", "0;2;x;b;c;d")


def _merge(spark, batches, fold_every):
    root = tempfile.mkdtemp(prefix="run-")
    for i, batch in enumerate(batches):
        _lines(spark, batch).coalesce(1).write.parquet(f"{root}/in/batch_{i:03d}")
        records.merge_deliveries_stream(
            spark, f"{root}/in/*", f"{root}/out", f"{root}/progress", files_per_batch=1, fold_every=fold_every
        ).awaitTermination()
    return root


def test_merging_depends_neither_on_batches_nor_on_order_nor_on_repeats(spark):
    expected = {("1", 3, "a2", None), ("3", 1, "f", "d"), ("5", 3, "g", "d")}
    orders = list(itertools.permutations([FIRST, SECOND, THIRD]))
    batchings = [*orders[::2], [FIRST + SECOND + THIRD], [THIRD, FIRST, SECOND, FIRST, THIRD], [[x] for x in SECOND + FIRST + THIRD]]
    for batches, fold_every in zip(batchings, itertools.cycle([2, 100])):
        root = _merge(spark, batches, fold_every)
        found = records.current_records(spark, f"{root}/out").collect()
        assert {(r["record_key"], r["delivery"], r["record"]["LIBELLE"], r["record"]["VAT"]) for r in found} == expected
        assert len(found) == 3
        aside = {(r["delivery"], r["fault"], r["line"]) for r in records.lines_set_aside(spark, f"{root}/out").collect()}
        assert aside == {(1, "malformed", "bad"), (3, "rejected", "0;2;x;b;c;d")}
        assert bool(glob.glob(f"{root}/out/records/folded_*")) == (fold_every == 2 and len(batches) > 1)


def test_a_replayed_batch_changes_nothing(spark):
    root = tempfile.mkdtemp(prefix="run-")
    for i, batch in enumerate([FIRST, SECOND, SECOND]):
        records.merge_batch(spark, root, _lines(spark, batch), min(i, 1), fold_every=2)
    found = {(r["record_key"], r["record"]["LIBELLE"]) for r in records.current_records(spark, root).collect()}
    assert found == {("1", "a2"), ("3", "f")}


def test_history_tells_what_each_correction_changed(spark):
    lines = deliveries.parsed(_lines(spark, [*THIRD, *FIRST, *SECOND, *SECOND])).where("fault is null")
    found = deliveries.history(lines.withColumn("record_key", deliveries.record_key())).collect()
    told = sorted((r["record_key"], r["valid_from"], r["valid_to"], r["changed"], r["record"]["LIBELLE"]) for r in found)
    assert told == [
        ("1", 1, 2, [], "a"), ("1", 2, None, ["LIBELLE", "VAT"], "a2"), ("3", 1, None, [], "f"), ("5", 3, None, [], "g"),
    ]


def test_an_empty_delivery_gives_empty_results(spark):
    nothing = _lines(spark, [])
    assert jobs.clean_delivery(spark, nothing, tempfile.mkdtemp(prefix="run-"), "1").count() == 0
    root = _merge(spark, [[]], 2)
    assert records.current_records(spark, f"{root}/out").count() == 0
