"""Whole jobs that read exports and write versioned outputs.

* ``clean_export``: clean the eight exports by their key rules and write each as one
  CSV file with a header to its own new folder.
* ``consolidate``: clean everything, keep one account per email, remap the
  four fact tables to master accounts, keep line items whose parent survived, and
  write all outputs under one run id.

Both take an input root, an output root and an optional run id.  Inputs are checked
for their expected columns before anything is written.  Counts of outputs are read back
from the written files.  Outputs are published atomically (see ``billfold.sources.versioned``);
a rerun with the same run id keeps completed outputs and writes only the missing ones.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billfold.operators import cleaning, identity, parents, remap
from billfold.plans.tables import EXPORT_TABLES, FACT_TABLES, LINE_TABLES, REFUND_REMAP_DROPPED, SPECS
from billfold.sources.catalog import read_table
from billfold.sources.csv import COMMA_QUOTE, Dialect, check_headers, read_csv, read_rows, write_csv
from billfold.sources.versioned import is_complete, new_run_id, path_exists, versioned_path, write_versioned

#: Output of the consolidation that is no export: account ids found under several emails.
CONFLICTS = "account_id_conflicts"
KEPT, WRITTEN = "kept", "written"

A, B = TypeVar("A"), TypeVar("B")

# Concurrent output writes: each is its own Spark job, so single-writer stages overlap.
WRITE_THREADS = 8


def read_exports(
    spark: SparkSession,
    input_root: str,
    input_format: str = "parquet",
    dialects: dict[str, Dialect] | None = None,
    only: list[str] | None = None,
) -> dict[str, DataFrame]:
    """The eight exports as text tables, each checked for its expected columns.

    ``input_format="parquet"`` reads ``ROOT/NAME.parquet``; ``"csv"`` reads the
    delimited files under ``ROOT/NAME``, each table in its own dialect unless ``dialects``
    names another, after checking the header of every file.
    """
    tables = {}
    for spec in EXPORT_TABLES:
        if only is not None and spec.name not in only:
            continue
        if input_format == "parquet":
            tables[spec.name] = read_table(spark, input_root, spec.name, check_columns=True)
        elif input_format == "csv":
            dialect, folder = (dialects or {}).get(spec.name, spec.dialect), f"{input_root.rstrip('/')}/{spec.name}"
            check_headers(spark, folder, dialect, spec.columns)
            tables[spec.name] = read_csv(spark, folder, dialect, columns=spec.columns)
        else:
            raise ValueError(f"unknown input format {input_format!r}")
    return tables


def in_parallel(work: Callable[[A], B], items: Iterable[A]) -> list[B]:
    """The results of ``work`` on all items, in their order; their Spark jobs overlap."""
    with ThreadPoolExecutor(max_workers=WRITE_THREADS) as pool:
        return list(pool.map(work, items))


def run_all(tasks: list[Callable[[], None]]) -> None:
    in_parallel(lambda task: task(), tasks)


def clean_export(
    spark: SparkSession,
    input_root: str,
    output_root: str,
    run_id: str | None = None,
    input_format: str = "parquet",
    dialects: dict[str, Dialect] | None = None,
) -> DataFrame:
    """Clean the eight exports and write each to ``OUTPUT/NAME_RUN`` as one CSV file.

    Returns ``table_name, rows_in, rows_kept`` per table.  An output folder that
    already exists is never replaced: the job fails for that table instead.
    """
    run_id = run_id or new_run_id()
    tables = read_exports(spark, input_root, input_format, dialects)
    existing = [versioned_path(output_root, s.name, run_id) for s in EXPORT_TABLES
                if path_exists(spark, versioned_path(output_root, s.name, run_id))]
    if existing:
        raise FileExistsError(f"outputs already exist: {existing}")

    def write(spec) -> None:
        kept = cleaning.clean(tables[spec.name], spec.keys)
        write_versioned(spark, output_root, spec.name, run_id, lambda p: write_csv(kept, p, COMMA_QUOTE, single_file=True))

    in_parallel(write, EXPORT_TABLES)
    return cleaning.union_all([cleaning.row_counts(tables[s.name], s.name, s.keys) for s in EXPORT_TABLES])


def _publish(spark: SparkSession, df: DataFrame, output_root: str, name: str, run_id: str, parquet: bool = False) -> str:
    """Write ``df`` as ``NAME_RUN``, unless the run has it already; tell which of both."""
    write = (lambda p: df.write.mode("errorifexists").parquet(p)) if parquet else (lambda p: write_csv(df, p, COMMA_QUOTE))
    return WRITTEN if write_versioned(spark, output_root, name, run_id, write, skip_existing=True)[1] else KEPT


def manifest(spark: SparkSession, output_root: str, run_id: str, status: dict[str, str]) -> DataFrame:
    """One row per output of a run, with the rows counted in its files, and what the run did with it."""

    def counted(name: str) -> DataFrame:
        path = versioned_path(output_root, name, run_id)
        rows = spark.read.parquet(path) if name == CONFLICTS else read_rows(spark, path)
        return rows.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), F.lit(run_id).alias("run_id"), "row_count", F.lit(status[name]).alias("status")
        )

    return cleaning.union_all(in_parallel(counted, status))


def consolidate(
    spark: SparkSession,
    input_root: str,
    output_root: str,
    run_id: str | None = None,
    input_format: str = "parquet",
    dialects: dict[str, Dialect] | None = None,
    only: list[str] | None = None,
) -> DataFrame:
    """Run the whole consolidation and return its ``manifest``.

    Outputs (all under one run id): ``accounts`` (one row per email group),
    ``purchase_orders``, ``invoices``, ``payments``, ``refunds`` (cleaned, account
    replaced by the master), the three line tables (cleaned lines whose parent is in
    an output fact), and ``account_id_conflicts`` (ids under several email groups) as Parquet.

    ``only`` names the outputs to write now; a later run with the same id writes the others.  Outputs that
    are complete stay untouched, and half-written ones are replaced.
    """
    run_id = run_id or new_run_id()
    tables = read_exports(spark, input_root, input_format, dialects)
    cleaned = {s.name: cleaning.clean(tables[s.name], s.keys) for s in EXPORT_TABLES}
    chosen = [*cleaned, CONFLICTS] if only is None else only
    if unknown := set(chosen) - {*cleaned, CONFLICTS}:
        raise ValueError(f"no such outputs: {sorted(unknown)}")
    for spec in LINE_TABLES:
        parent = spec.parent[1]
        if spec.name in chosen and parent not in chosen and not is_complete(spark, versioned_path(output_root, parent, run_id)):
            raise ValueError(f"{spec.name} needs the output {parent}")

    # The identity map is built once, written, and read back: every remap reuses the
    # stored table instead of recomputing the grouping, and its lineage is cut.
    _publish(spark, identity.identity_map(cleaned["accounts"]), output_root, "identity_map", run_id, parquet=True)
    id_map = spark.read.parquet(versioned_path(output_root, "identity_map", run_id))

    first = {"accounts": identity.survivors(cleaned["accounts"]), CONFLICTS: identity.id_conflicts(cleaned["accounts"])}
    first |= {s.name: remap.remap(cleaned[s.name], id_map, s.account_column) for s in FACT_TABLES}

    def with_parent(spec) -> DataFrame:
        """Lines whose parent stands in the published output, so that no account is looked up again."""
        fk, parent_table, parent_key = spec.parent
        parent = read_rows(spark, versioned_path(output_root, parent_table, run_id), SPECS[parent_table].columns)
        return parents.with_parent(cleaned[spec.name], parent, fk, parent_key)

    def write(name: str) -> str:
        df = first[name] if name in first else with_parent(SPECS[name])
        return _publish(spark, df, output_root, name, run_id, parquet=name == CONFLICTS)

    status = {}
    for names in ([n for n in chosen if n in first], [n for n in chosen if n not in first]):
        status |= zip(names, in_parallel(write, names), strict=True)
    return manifest(spark, output_root, run_id, status)


def consolidate_billing(
    spark: SparkSession,
    input_root: str,
    output_root: str,
    run_id: str | None = None,
    input_format: str = "parquet",
    dialects: dict[str, Dialect] | None = None,
) -> DataFrame:
    """``consolidate``, returning ``table_name, row_count`` of the eight tables."""
    outputs = consolidate(spark, input_root, output_root, run_id, input_format, dialects)
    return outputs.where(F.col("table_name") != CONFLICTS).select("table_name", "row_count")


def unique_accounts_job(
    spark: SparkSession,
    input_root: str,
    output_root: str,
    run_id: str | None = None,
    input_format: str = "parquet",
    dialects: dict[str, Dialect] | None = None,
) -> str:
    """Write one account per email group (cleaned accounts) as CSV parts; return the path."""
    run_id = run_id or new_run_id()
    accounts = read_exports(spark, input_root, input_format, dialects, only=["accounts"])["accounts"]
    survivors = identity.survivors(cleaning.clean(accounts, SPECS["accounts"].keys))
    path, _ = write_versioned(spark, output_root, "accounts_unique", run_id, lambda p: write_csv(survivors, p, COMMA_QUOTE))
    return path


def remap_facts_job(
    spark: SparkSession,
    input_root: str,
    output_root: str,
    run_id: str | None = None,
    input_format: str = "parquet",
    dialects: dict[str, Dialect] | None = None,
) -> DataFrame:
    """Point the account column of the four fact tables at master accounts.

    The identity map is built once from the cleaned accounts, written as
    ``identity_map_RUN`` and reused by the four remaps.  Orders, invoices and payments
    are cleaned first; refunds are remapped as exported, without the unnamed code
    column.  Each result is written as CSV parts to ``<table>_remapped_RUN``.  Returns
    ``table_name, row_count``.
    """
    run_id = run_id or new_run_id()
    names = ["accounts"] + [s.name for s in FACT_TABLES]
    tables = read_exports(spark, input_root, input_format, dialects, only=names)
    accounts = cleaning.clean(tables["accounts"], SPECS["accounts"].keys)
    _publish(spark, identity.identity_map(accounts), output_root, "identity_map", run_id, parquet=True)
    id_map = spark.read.parquet(versioned_path(output_root, "identity_map", run_id))

    def write(spec) -> tuple[str, str]:
        raw = spec.name == "refunds"
        fact = tables[spec.name] if raw else cleaning.clean(tables[spec.name], spec.keys)
        columns = [c for c in spec.columns if not raw or c != REFUND_REMAP_DROPPED]
        name = f"{spec.name}_remapped"
        return name, _publish(spark, remap.remap(fact, id_map, spec.account_column, columns=columns), output_root, name, run_id)

    return manifest(spark, output_root, run_id, dict(in_parallel(write, FACT_TABLES))).select("table_name", "row_count")


def write_table(
    spark: SparkSession,
    df: DataFrame,
    output_root: str,
    name: str,
    run_id: str | None = None,
    single_file: bool = False,
    lossless: bool = False,
    dialect: Dialect = COMMA_QUOTE,
) -> str:
    """Write ``df`` as CSV to a new ``OUTPUT/NAME_RUN`` folder and return its path."""
    run_id = run_id or new_run_id()
    path, _ = write_versioned(
        spark, output_root, name, run_id,
        lambda p: write_csv(df, p, dialect, single_file=single_file, lossless=lossless),
    )
    return path

