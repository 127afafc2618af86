"""CSV dialects, versioned outputs, raw lines and compaction on real files."""

import collections
import glob
import os
import tempfile

import pytest

from billfold.sources import export_lines
from billfold.sources.csv import COMMA_PIPE, COMMA_QUOTE, SEMICOLON_PIPE, convert_dialect, read_csv, write_csv
from billfold.sources.versioned import write_versioned

# Made-up values that stress the CSV options: separators, quotes, spaces, NULL, ''.
TRICKY = [
    ("1", "plain", "x"),
    ("2", "a,b;c", "|pipe|"),
    ("3", ' "quoted" ', "  "),
    ("4", None, ""),
    ("5", "back\\slash", "é à ü"),
    ("5", "back\\slash", "é à ü"),
]


def _df(spark):
    return spark.createDataFrame(TRICKY, "ID string, A string, B string")


def _fresh():
    return tempfile.mkdtemp(prefix="run-")


def test_lossless_round_trip_in_every_dialect(spark):
    for dialect in (COMMA_PIPE, SEMICOLON_PIPE, COMMA_QUOTE):
        path = os.path.join(_fresh(), "out")
        write_csv(_df(spark), path, dialect, lossless=True)
        back = read_csv(spark, path, dialect, lossless=True)
        assert collections.Counter(back.collect()) == collections.Counter(_df(spark).collect()), dialect


def test_default_round_trip_reads_empty_as_null(spark):
    path = os.path.join(_fresh(), "out")
    write_csv(_df(spark), path, SEMICOLON_PIPE)
    back = collections.Counter(tuple(r) for r in read_csv(spark, path, SEMICOLON_PIPE).collect())
    expected = collections.Counter(tuple(None if v == "" else v for v in r) for r in TRICKY)
    assert back == expected


def test_dialect_conversion_writes_comma_and_double_quotes(spark):
    root = _fresh()
    write_csv(_df(spark), f"{root}/src", SEMICOLON_PIPE)
    convert_dialect(spark, f"{root}/src", f"{root}/dst", SEMICOLON_PIPE, COMMA_QUOTE)
    text = "".join(open(p, encoding="utf-8").read() for p in glob.glob(f"{root}/dst/*.csv"))
    assert '"a,b;c"' in text and "|pipe|" in text
    back = collections.Counter(tuple(r) for r in read_csv(spark, f"{root}/dst", COMMA_QUOTE).collect())
    assert back == collections.Counter(tuple(None if v == "" else v for v in r) for r in TRICKY)


def test_single_file_sink_even_when_empty(spark):
    root = _fresh()
    write_csv(_df(spark), f"{root}/one", COMMA_QUOTE, single_file=True)
    write_csv(_df(spark).where("ID = 'none'"), f"{root}/empty", COMMA_QUOTE, single_file=True)
    assert len(glob.glob(f"{root}/one/*.csv")) == 1
    files = glob.glob(f"{root}/empty/*.csv")
    assert len(files) == 1
    assert open(files[0]).read().startswith("ID,A,B")


def test_many_tasks_write_one_file_and_none_reads_all_rows(spark, monkeypatch):
    monkeypatch.setattr("billfold.sources.csv.PIECE_BYTES", 1000)
    monkeypatch.setattr("pyspark.sql.DataFrame.repartition", None)
    root = _fresh()
    rows = spark.range(0, 3000, 1, 6).selectExpr("cast(id AS string) AS ID", "concat('a,\"', id) AS A")
    write_csv(rows, f"{root}/one", COMMA_QUOTE, single_file=True)
    assert len(glob.glob(f"{root}/one/*.csv")) == 1 and not glob.glob(f"{root}/one/_parts")
    assert [tuple(r) for r in read_csv(spark, f"{root}/one", COMMA_QUOTE).collect()] == [(str(i), f'a,"{i}') for i in range(3000)]


def test_versioned_write_never_replaces(spark):
    root = _fresh()
    path, written = write_versioned(spark, root, "refunds", "42", lambda p: write_csv(_df(spark), p))
    assert written and path.endswith("/refunds_42")
    with pytest.raises(FileExistsError):
        write_versioned(spark, root, "refunds", "42", lambda p: write_csv(_df(spark).limit(1), p))
    assert read_csv(spark, path, COMMA_QUOTE).count() == len(TRICKY)
    _, again = write_versioned(spark, root, "refunds", "42", lambda p: None, skip_existing=True)
    assert again is False


def test_read_csv_checks_header_against_columns(spark):
    path = os.path.join(_fresh(), "out")
    write_csv(_df(spark), path, COMMA_PIPE)
    with pytest.raises(Exception):
        read_csv(spark, path, COMMA_PIPE, columns=["ID", "B", "A"]).collect()


def _write_parts(root: str, parts: dict[str, str]) -> str:
    folder = os.path.join(root, "parts")
    os.makedirs(folder)
    for name, text in parts.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
            f.write(text)
    return folder


def test_read_lines_numbers_lines_per_file(spark):
    folder = _write_parts(_fresh(), {"part-0.csv": "h\na\nb\n", "part-1.csv": "h\n\nc\nh\n", "part-2.csv": ""})
    rows = export_lines.read_lines(spark, folder).collect()
    got = sorted((os.path.basename(r["file_name"]), r["line_no"], r["line"]) for r in rows)
    assert got == [
        ("part-0.csv", 1, "h"), ("part-0.csv", 2, "a"), ("part-0.csv", 3, "b"),
        ("part-1.csv", 1, "h"), ("part-1.csv", 2, ""), ("part-1.csv", 3, "c"), ("part-1.csv", 4, "h"),
    ]


def test_compaction_writes_one_file_in_order(spark):
    root = _fresh()
    folder = _write_parts(root, {"b.csv": "h\nx\nx\n", "a.csv": "h\n1\n2\n", "c.csv": "h\n", "d.csv": "h\n\nh\nz\n"})
    lines = export_lines.read_lines(spark, folder)
    export_lines.write_compacted(lines, f"{root}/merged")
    files = [p for p in glob.glob(f"{root}/merged/part-*")]
    assert len(files) == 1
    assert open(files[0], encoding="utf-8").read().split("\n")[:-1] == ["h", "1", "2", "x", "x", "", "h", "z"]


def test_compaction_refuses_mismatched_headers(spark):
    root = _fresh()
    folder = _write_parts(root, {"a.csv": "a,b\n1,2\n", "b.csv": "b,a\n3,4\n"})
    with pytest.raises(export_lines.HeaderMismatch):
        export_lines.write_compacted(export_lines.read_lines(spark, folder), f"{root}/merged")
    assert not os.path.exists(f"{root}/merged")


def test_positional_read_and_field_counts(spark):
    # Made-up export lines: a header, a quoted comma, a short line, a long line, an empty line.
    header = ",".join(f"c{i}" for i in range(22))
    good = ",".join(["v"] * 14 + ["|a, b|"] + [""] * 7)
    rows = [("f", 1, header), ("f", 2, good), ("f", 3, "1,2,3"), ("f", 4, ",".join(["x"] * 23)), ("f", 5, ""),
            ("g", 1, header)]
    lines = spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
    bound = {r["line_no"]: r for r in export_lines.positional_accounts(lines).collect()}
    assert set(bound) == {2, 3, 4, 5}
    assert bound[2]["ORGANISATION"] == "a, b" and bound[2]["FORKEDFROMNIC"] is None and not bound[2]["malformed"]
    assert bound[3]["malformed"] and bound[4]["malformed"] and bound[5]["malformed"]
    counts = {r["line_no"]: r["n_fields"] for r in export_lines.malformed_lines(lines).collect()}
    assert counts == {3: 3, 4: 23, 5: 1}


def test_positional_read_matches_python_csv_on_real_lines(spark, sf001):
    import csv

    from billfold.plans import queries
    from billfold.plans.tables import ACCOUNT_COLUMNS

    lines = {(r["file_name"], r["line_no"]): r["line"] for r in spark.read.parquet(f"{sf001}/account_export_lines.parquet").collect()}
    for r in queries.positional_read(spark, sf001).where("NOT malformed").collect():
        fields = next(csv.reader([lines[(r["file_name"], r["line_no"])]], quotechar="|"))
        assert [None if f == "" else f for f in fields] == [r[c] for c in ACCOUNT_COLUMNS]


def test_repeated_header_rows_are_dropped(spark):
    folder = _write_parts(_fresh(), {"a.csv": "ID;A\n1;x\nID;A\n2;y\n", "b.csv": "ID;A\n3;ID\n"})
    rows = sorted(tuple(r) for r in read_csv(spark, folder, SEMICOLON_PIPE).collect())
    assert rows == [("1", "x"), ("2", "y"), ("3", "ID")]
    kept = read_csv(spark, folder, SEMICOLON_PIPE, drop_headers=False).count()
    assert kept == 4
