"""Pseudonymised exports: consistent, one to one, and treated by cleaning and merging like the original."""

import glob
import re
from collections import defaultdict

import pytest

from billfold.operators import cleaning, identity
from billfold.operators.pseudonyms import pseudonymized
from billfold.plans import written
from billfold.plans.tables import ACCOUNT_IDS, EXPORT_TABLES, PERSONAL, SPECS

MISSING = re.compile(r" *|null|[-+]?0*\.?0*|", re.I)


def test_pseudonyms_follow_the_exact_text(spark):
    values = ["7", "007", " 7", "7 ", "ab", "AB", None, "", " ", "null", "NULL", "0", " 0", "-0.0", "0.5", "null ", "7\n"]
    table = spark.createDataFrame([(v, v, v, v) for v in values], "NIC string, NICBILL string, EMAIL string, NOM string")

    def named(secret):
        return [tuple(r) for r in pseudonymized(table, secret, ["NIC", "NICBILL"], ["EMAIL"], ["NOM"]).collect()]

    rows = named(b"key")
    for value, (nic, bill, email, name) in zip(values, rows, strict=True):
        assert nic == bill and name is None
        if value in (None, "", " ", "null", "NULL", "0", " 0", "-0.0"):
            assert nic == value and email == value
        else:
            assert nic != value and email.endswith("@mail.invalid")
            assert bool(re.fullmatch("[1-9][0-9]*", nic)) == (value in ("7", "007", " 7", "7 ", "0.5"))
    made = [r[0] for v, r in zip(values, rows, strict=True) if r[0] != v]
    assert len(set(made)) == len(made) and named(b"key") == rows and named(b"other")[0] != rows[0]
    with pytest.raises(ValueError):
        pseudonymized(table, b"", [], [], [])


@pytest.fixture(scope="module")
def exports(spark, sf001):
    """Rows of all tables before and after, and the files written."""
    spark.conf.set("billfold.pseudonym.secret", "made-up-key-for-the-test")
    folder = written.output_root(spark).removeprefix("file:")
    before = set(glob.glob(f"{folder}/*_pseudonymized_*"))
    after = defaultdict(list)
    for r in written.pseudonymized_export(spark, sf001).collect():
        after[r.table_name].append(r.record)
    tables = {s.name: [r.asDict() for r in spark.read.parquet(f"{sf001}/{s.name}.parquet").collect()] for s in EXPORT_TABLES}
    spark.conf.unset("billfold.pseudonym.secret")
    return tables, after, set(glob.glob(f"{folder}/*_pseudonymized_*")) - before


def test_only_ids_emails_and_personal_data_change(exports):
    before, after, _ = exports
    replaced = {*ACCOUNT_IDS, "EMAIL"}
    for spec in EXPORT_TABLES:
        keep = [c for c in spec.columns if c not in replaced and c not in PERSONAL]
        key = lambda r: tuple(repr(r[c]) for c in keep)
        assert sorted(map(key, before[spec.name])) == sorted(map(key, after[spec.name]))
        assert all(r[c] is None for r in after[spec.name] for c in spec.columns if c in PERSONAL)
        for c in replaced & set(spec.columns):
            missing = lambda rows: sorted(repr(r[c]) for r in rows if r[c] is None or MISSING.fullmatch(r[c]))
            assert missing(before[spec.name]) == missing(after[spec.name])
            assert len({r[c] for r in before[spec.name]}) == len({r[c] for r in after[spec.name]})


def test_equal_ids_stay_equal_across_tables(exports):
    before, after, _ = exports
    ids = [{r[c] for t in rows for r in rows[t] for c in ACCOUNT_IDS if c in r} for rows in (before, after)]
    assert len(ids[0]) == len(ids[1])
    shared = lambda rows: len({r["NIC"] for r in rows["accounts"]} & {r["NICADMIN"] for r in rows["purchase_orders"]})
    assert shared(before) == shared(after) > 10


def test_cleaning_and_merging_give_the_same_counts(spark, exports):
    counts = []
    for rows in exports[:2]:
        sizes = []
        for spec in EXPORT_TABLES:
            table = spark.createDataFrame([tuple(r[c] for c in spec.columns) for r in rows[spec.name]], ", ".join(f"{c} string" for c in spec.columns))
            kept = cleaning.clean(table, spec.keys)
            sizes.append(kept.count())
            if spec is SPECS["accounts"]:
                sizes += [identity.survivors(kept).count(), identity.identity_map(kept).count()]
        counts.append(sizes)
    assert counts[0] == counts[1]


def test_files_hold_neither_the_secret_nor_originals(exports):
    before, _, folders = exports
    assert len(folders) == len(EXPORT_TABLES)
    text = "\n".join(open(f, encoding="utf-8").read() for folder in folders for f in glob.glob(f"{folder}/*.csv"))
    assert "made-up-key" not in text
    emails = {r["EMAIL"] for r in before["accounts"] if r["EMAIL"] and "@" in r["EMAIL"]}
    assert emails and not any(e in text for e in emails)
