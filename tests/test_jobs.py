"""Whole jobs: input checks, run ids, restarts and no overwrites."""

import glob
import os
import shutil
import tempfile

import pytest

from billfold.plans import jobs


def _fresh():
    return tempfile.mkdtemp(prefix="run-")


def test_consolidation_restart_keeps_completed_outputs(spark, sf001):
    out = _fresh()
    first = {r["table_name"]: r["row_count"] for r in jobs.consolidate_billing(spark, sf001, out, run_id="7").collect()}
    stamps = {p: os.path.getmtime(p) for p in glob.glob(f"{out}/*_7")}
    assert len(stamps) == 10  # eight outputs and two side tables
    again = {r["table_name"]: r["row_count"] for r in jobs.consolidate_billing(spark, sf001, out, run_id="7").collect()}
    assert again == first
    assert {p: os.path.getmtime(p) for p in glob.glob(f"{out}/*_7")} == stamps


def test_consolidation_writes_only_missing_outputs(spark, sf001):
    out = _fresh()
    first = {r["table_name"]: r["row_count"] for r in jobs.consolidate_billing(spark, sf001, out, run_id="8").collect()}
    # Simulate a run that stopped before publishing the refunds output.
    shutil.rmtree(f"{out}/refunds_8")
    again = {r["table_name"]: r["row_count"] for r in jobs.consolidate_billing(spark, sf001, out, run_id="8").collect()}
    assert again == first and os.path.isdir(f"{out}/refunds_8")


def test_a_restart_keeps_complete_outputs_and_replaces_half_written_ones(spark, sf001):
    out = _fresh()
    first = jobs.consolidate(spark, sf001, out, run_id="9", only=["accounts", "purchase_orders"]).collect()
    assert {(r.table_name, r.status) for r in first} == {("accounts", "written"), ("purchase_orders", "written")}
    # An output whose files were only partly moved when the run stopped.
    os.makedirs(f"{out}/invoices_9")
    with open(f"{out}/invoices_9/part-0.csv", "w") as f:
        f.write("half\n")
    stamps = {p: os.path.getmtime(p) for p in glob.glob(f"{out}/accounts_9/*") + glob.glob(f"{out}/purchase_orders_9/*")}
    rows = {r.table_name: r for r in jobs.consolidate(spark, sf001, out, run_id="9").collect()}
    assert {n for n, r in rows.items() if r.status == "kept"} == {"accounts", "purchase_orders"} and len(rows) == 9
    assert {r.run_id for r in rows.values()} == {"9"}
    assert {p: os.path.getmtime(p) for p in stamps} == stamps
    whole = {r.table_name: r.row_count for r in jobs.consolidate(spark, sf001, _fresh(), run_id="1").collect()}
    assert {n: r.row_count for n, r in rows.items()} == whole
    with pytest.raises(ValueError, match="refund_lines"):
        jobs.consolidate(spark, sf001, _fresh(), only=["refund_lines"])


def test_a_wrong_header_stops_the_job_before_any_output(spark, sf001):
    from billfold.plans.tables import EXPORT_TABLES
    from billfold.sources.csv import write_csv

    exports, out = _fresh(), _fresh()
    for spec in EXPORT_TABLES:
        write_csv(spark.read.parquet(f"{sf001}/{spec.name}.parquet"), f"{exports}/{spec.name}", spec.dialect)
    counts = jobs.clean_export(spark, exports, out, run_id="1", input_format="csv").collect()
    assert {r.table_name: r.rows_kept for r in counts} == {
        s.name: spark.read.option("header", True).csv(f"{out}/{s.name}_1").count() for s in EXPORT_TABLES
    }
    with open(f"{exports}/refund_lines/late.csv", "w") as f:
        f.write("ID;LIBELLE\n1;x\n")
    out = _fresh()
    for job in (jobs.clean_export, jobs.consolidate):
        with pytest.raises(ValueError, match="late.csv"):
            job(spark, exports, out, run_id="2", input_format="csv")
    assert os.listdir(out) == []


def test_inputs_are_checked_before_writing(spark, sf001):
    broken = _fresh()
    for path in glob.glob(f"{sf001}/*.parquet"):
        name = os.path.basename(path)
        if name == "payments.parquet":
            spark.read.parquet(path).drop("CLEPAIEMENT").write.parquet(f"{broken}/{name}")
        else:
            os.symlink(path, f"{broken}/{name}")
    out = _fresh()
    with pytest.raises(ValueError, match="CLEPAIEMENT"):
        jobs.consolidate_billing(spark, broken, out, run_id="1")
    assert os.listdir(out) == []


def test_clean_export_writes_one_file_per_table_and_never_overwrites(spark, sf001):
    out = _fresh()
    counts = jobs.clean_export(spark, sf001, out, run_id="5").collect()
    assert len(counts) == 8
    for r in counts:
        files = glob.glob(f"{out}/{r['table_name']}_5/*.csv")
        assert len(files) == 1
    with pytest.raises(FileExistsError):
        jobs.clean_export(spark, sf001, out, run_id="5")


def test_consolidation_from_delimited_exports(spark, sf001):
    from pyspark.sql import functions as F

    from billfold.sources.csv import COMMA_PIPE, SEMICOLON_PIPE, write_csv

    semicolon = {"purchase_orders", "refunds", "order_lines", "invoice_lines", "refund_lines"}
    exports = _fresh()
    dialects = {}
    from billfold.plans.tables import EXPORT_TABLES

    for spec in EXPORT_TABLES:
        dialect = SEMICOLON_PIPE if spec.name in semicolon else COMMA_PIPE
        dialects[spec.name] = dialect
        write_csv(spark.read.parquet(f"{sf001}/{spec.name}.parquet"), f"{exports}/{spec.name}", dialect)
    from_csv = jobs.consolidate_billing(spark, exports, _fresh(), run_id="c", input_format="csv", dialects=dialects)
    # A delimited export cannot tell '' from NULL: both are an empty field, read as NULL.
    as_read = _fresh()
    for spec in EXPORT_TABLES:
        df = spark.read.parquet(f"{sf001}/{spec.name}.parquet")
        df.select(*[F.when(F.col(c) != "", F.col(c)).alias(c) for c in df.columns]).write.parquet(
            f"{as_read}/{spec.name}.parquet"
        )
    from_parquet = jobs.consolidate_billing(spark, as_read, _fresh(), run_id="p")
    assert sorted(from_csv.collect()) == sorted(from_parquet.collect())
