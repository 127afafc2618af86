"""Queries whose result is an output: each writes a new versioned folder and returns its rows.

Results are CSV with a header, in the lossless mode, so that the rows read back equal those
written.  Every task writes its own file.
Folders lie under the session setting ``billfold.output.dir``, or the checkpoint folder
if it is not set.
"""

from __future__ import annotations

import secrets
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billfold.operators import remap
from billfold.operators.cleaning import union_all
from billfold.operators.graph import ensure_checkpoint_dir
from billfold.operators.pseudonyms import pseudonymized
from billfold.operators.skew import salted_join
from billfold.plans import queries
from billfold.plans.jobs import in_parallel, write_table
from billfold.plans.tables import ACCOUNT_IDS, EXPORT_TABLES, INVOICES, PAYMENTS, PERSONAL, PURCHASE_ORDERS, REFUNDS
from billfold.sources import export_lines
from billfold.sources.catalog import read_table
from billfold.sources.csv import COMMA_QUOTE, read_csv
from billfold.sources.versioned import new_run_id, write_versioned


def output_root(spark: SparkSession) -> str:
    """The folder for outputs of this session's queries."""
    return spark.conf.get("billfold.output.dir", None) or f"{ensure_checkpoint_dir(spark)}/outputs"


def _run() -> str:
    return f"{new_run_id()}-{uuid.uuid4().hex[:8]}"


def _published(spark: SparkSession, rows: DataFrame, name: str, run_id: str | None = None) -> DataFrame:
    path = write_table(spark, rows, output_root(spark), name, run_id or _run(), lossless=True)
    return read_csv(spark, path, COMMA_QUOTE, rows.columns, lossless=True, drop_headers=False)


def _cleaned(spark: SparkSession, root: str, name: str) -> DataFrame:
    return _published(spark, queries.cleaned(spark, root, name), name)


def clean_accounts(spark: SparkSession, root: str) -> DataFrame:
    return _cleaned(spark, root, "accounts")


def clean_purchase_orders(spark: SparkSession, root: str) -> DataFrame:
    return _cleaned(spark, root, "purchase_orders")


def clean_invoices(spark: SparkSession, root: str) -> DataFrame:
    return _cleaned(spark, root, "invoices")


def clean_payments(spark: SparkSession, root: str) -> DataFrame:
    return _cleaned(spark, root, "payments")


def clean_refunds(spark: SparkSession, root: str) -> DataFrame:
    return _cleaned(spark, root, "refunds")


def clean_order_lines(spark: SparkSession, root: str) -> DataFrame:
    return _cleaned(spark, root, "order_lines")


def clean_invoice_lines(spark: SparkSession, root: str) -> DataFrame:
    return _cleaned(spark, root, "invoice_lines")


def clean_refund_lines(spark: SparkSession, root: str) -> DataFrame:
    return _cleaned(spark, root, "refund_lines")


def unique_accounts(spark: SparkSession, root: str) -> DataFrame:
    return _published(spark, queries.unique_accounts(spark, root), "unique_accounts")


def _remapped(spark: SparkSession, root: str, spec, **options) -> DataFrame:
    """Build the account map once, store it, and point the table at it."""
    ensure_checkpoint_dir(spark)
    id_map = queries.identity_map(spark, root).checkpoint()
    return _published(spark, queries.remapped(spark, root, spec, id_map, **options), f"{spec.name}_remapped")


def remap_orders(spark: SparkSession, root: str) -> DataFrame:
    return _remapped(spark, root, PURCHASE_ORDERS)


def remap_invoices(spark: SparkSession, root: str) -> DataFrame:
    return _remapped(spark, root, INVOICES)


def remap_payments(spark: SparkSession, root: str) -> DataFrame:
    return _remapped(spark, root, PAYMENTS)


def remap_refunds(spark: SparkSession, root: str) -> DataFrame:
    return _remapped(spark, root, REFUNDS, **queries.REFUND_OPTIONS)


def order_lines_with_parent(spark: SparkSession, root: str) -> DataFrame:
    return _published(spark, queries.order_lines_with_parent(spark, root), "order_lines_with_parent")


def invoice_lines_with_parent(spark: SparkSession, root: str) -> DataFrame:
    return _published(spark, queries.invoice_lines_with_parent(spark, root), "invoice_lines_with_parent")


def refund_lines_with_parent(spark: SparkSession, root: str) -> DataFrame:
    return _published(spark, queries.refund_lines_with_parent(spark, root), "refund_lines_with_parent")


def fork_chain_remap(spark: SparkSession, root: str) -> DataFrame:
    """Point orders and invoices of forked accounts at the account that the chain of forks began with.

    Each table is written with its account replaced.  Returned are the records with their own account, its root and
    the master account of its email.  Accounts whose chain is circular or branches are their own root.
    """
    ensure_checkpoint_dir(spark)
    roots = queries.fork_chain_roots(spark, root).select("id", F.coalesce("root_id", "id").alias("root_id"))
    known = roots.join(remap.one_master_per_id(queries.identity_map(spark, root)), "id").withColumnRenamed("id", "NIC").checkpoint()
    run_id, pointed = _run(), []
    for spec in (PURCHASE_ORDERS, INVOICES):
        facts = salted_join(queries.cleaned(spark, root, spec.name), known, spec.account_column).checkpoint()
        _published(spark, facts.withColumn(spec.account_column, F.col("root_id")).select(*spec.columns), f"{spec.name}_at_root", run_id)
        pointed.append(facts.select(
            F.lit(spec.name).alias("table_name"), F.col(spec.record_key).alias("record_key"),
            F.col(spec.account_column).alias("account_id"), "root_id", "master_id",
        ))
    return pointed[0].unionByName(pointed[1])


def pseudonymized_export(spark: SparkSession, root: str) -> DataFrame:
    """All exports, safe to analyse: pseudonyms for accounts and emails, no other personal data, nothing else changed.

    The session setting ``billfold.pseudonym.secret`` makes pseudonyms the same in later runs.  Without it
    a random secret is used and forgotten, and nobody can tie the pseudonyms to anything again.
    Returns each written row as a map from column name to value.
    """
    secret = (spark.conf.get("billfold.pseudonym.secret", None) or secrets.token_hex(32)).encode()
    run_id = _run()

    def write(spec) -> DataFrame:
        safe = pseudonymized(read_table(spark, root, spec.name, check_columns=True), secret, ACCOUNT_IDS, ["EMAIL"], PERSONAL)
        rows = _published(spark, safe, f"{spec.name}_pseudonymized", run_id)
        record = F.create_map(*[x for c in rows.columns for x in (F.lit(c), F.col(c))])
        return rows.select(F.lit(spec.name).alias("table_name"), record.alias("record"))

    return union_all(in_parallel(write, EXPORT_TABLES))


def compact_parts(spark: SparkSession, root: str) -> DataFrame:
    """Write the merged export as one file; returns its lines with their numbers.

    Fails before any output if the parts start with different headers.
    """
    lines = queries.account_export_lines(spark, root)
    write_versioned(spark, output_root(spark), "compacted", _run(), lambda path: export_lines.write_compacted(lines, path))
    return export_lines.compacted(lines)
