"""Named queries over a folder of export tables stored as Parquet.

Each function takes ``(spark, root)``, where ``root`` holds ``NAME.parquet`` per table,
and returns a lazy DataFrame; nothing is collected.  They are the library's entry
points for reports and checks; the writing jobs are in ``billfold.plans.jobs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from billfold.functions.keys import decimal_cents
from billfold.operators import cleaning, graph, identity, matching, parents, sketches
from billfold.operators.skew import salted_join
from billfold.plans import customers, documents, reports
from billfold.plans.tables import (
    EXPORT_TABLES,
    FACT_TABLES,
    INVOICES,
    LINE_TABLES,
    ORDER_ACCOUNT_REFERENCES,
    PAYMENTS,
    PURCHASE_ORDERS,
    REFUND_REMAP_DROPPED,
    REFUNDS,
    SPECS,
)
from billfold.sources import export_lines
from billfold.sources.catalog import read_table


def cleaned(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Table ``name`` with rows failing its key rules removed."""
    return cleaning.clean(read_table(spark, root, name), SPECS[name].keys)


def clean_accounts(spark: SparkSession, root: str) -> DataFrame:
    return cleaned(spark, root, "accounts")


def clean_purchase_orders(spark: SparkSession, root: str) -> DataFrame:
    return cleaned(spark, root, "purchase_orders")


def clean_invoices(spark: SparkSession, root: str) -> DataFrame:
    return cleaned(spark, root, "invoices")


def clean_payments(spark: SparkSession, root: str) -> DataFrame:
    return cleaned(spark, root, "payments")


def clean_refunds(spark: SparkSession, root: str) -> DataFrame:
    return cleaned(spark, root, "refunds")


def clean_order_lines(spark: SparkSession, root: str) -> DataFrame:
    return cleaned(spark, root, "order_lines")


def clean_invoice_lines(spark: SparkSession, root: str) -> DataFrame:
    return cleaned(spark, root, "invoice_lines")


def clean_refund_lines(spark: SparkSession, root: str) -> DataFrame:
    return cleaned(spark, root, "refund_lines")


# ---------------------------------------------------------------- key reports


def clean_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows in and rows kept per export table."""
    return cleaning.union_all(
        [cleaning.row_counts(read_table(spark, root, s.name), s.name, s.keys) for s in EXPORT_TABLES]
    )


def key_failures_by_column(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.union_all(
        [cleaning.key_failures(read_table(spark, root, s.name), s.name, s.keys) for s in EXPORT_TABLES]
    )


def key_format_profile(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.union_all(
        [cleaning.key_profile(read_table(spark, root, s.name), s.name, s.profile_keys) for s in EXPORT_TABLES]
    )


def key_value_rules(spark: SparkSession, root: str) -> DataFrame:
    cells = cleaning.union_all(
        [cleaning.key_cells(read_table(spark, root, s.name), s.key_columns) for s in EXPORT_TABLES]
    )
    return cleaning.key_value_rules(cells)


def rejected_key_rows(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.union_all(
        [cleaning.quarantine(read_table(spark, root, s.name), s.name, s.keys) for s in EXPORT_TABLES]
    )


def duplicate_row_counts(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.union_all(
        [cleaning.duplicate_rows(read_table(spark, root, s.name), s.name) for s in EXPORT_TABLES]
    )


# ---------------------------------------------------------------- identity


def email_groups(spark: SparkSession, root: str) -> DataFrame:
    return identity.email_groups(clean_accounts(spark, root))


def email_masters(spark: SparkSession, root: str) -> DataFrame:
    return identity.email_masters(clean_accounts(spark, root))


def identity_map(spark: SparkSession, root: str) -> DataFrame:
    return identity.identity_map(clean_accounts(spark, root))


def moved_accounts(spark: SparkSession, root: str) -> DataFrame:
    return identity.moved_ids(identity_map(spark, root))


def account_id_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return identity.id_conflicts(clean_accounts(spark, root))


def unique_accounts(spark: SparkSession, root: str) -> DataFrame:
    return identity.survivors(clean_accounts(spark, root))


def unique_accounts_blanks_separate(spark: SparkSession, root: str) -> DataFrame:
    return identity.survivors(clean_accounts(spark, root), group_cols=identity.blank_separate_group())


def unique_accounts_normalized_email(spark: SparkSession, root: str) -> DataFrame:
    return identity.survivors(clean_accounts(spark, root), group_cols=identity.normalized_group())


def unique_accounts_earliest_master(spark: SparkSession, root: str) -> DataFrame:
    """One account per email whose master is the earliest-created account.

    Creation dates are ``YYYY-MM-DD...`` text, which sorts in time order; a missing or
    unreadable date (such as ``0000-00-00 00:00:00``) ranks after every readable one,
    and ties fall back to the usual (length, id) rule.
    """
    created = F.col("DATE_CREATION")
    readable = created.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}") & ~created.startswith("0000")
    date = F.when(readable, created)
    return identity.survivors(clean_accounts(spark, root), order_by=[date.isNull(), date])


def accounts_with_merged_ids(spark: SparkSession, root: str) -> DataFrame:
    return identity.survivors(clean_accounts(spark, root), merged_ids=True)


def heavy_email_groups(spark: SparkSession, root: str, top: int = 20) -> DataFrame:
    """The ``top`` email groups by cleaned account rows (ties by email)."""
    sizes = identity.group_sizes(clean_accounts(spark, root))
    ranked = sizes.orderBy(F.desc("n_rows"), F.asc("email")).limit(top)
    rank = F.row_number().over(Window.orderBy(F.desc("n_rows"), F.asc("email")))
    return ranked.select(rank.alias("rank"), "email", "n_rows", "n_ids")


# ---------------------------------------------------------------- remapping


#: Refunds are remapped as exported (no key cleaning), without the unnamed code column.
REFUND_OPTIONS = {"raw": True, "columns": [c for c in REFUNDS.columns if c != REFUND_REMAP_DROPPED]}


def remap_amount_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Per fact table, rows and amounts going into and coming out of the remap."""
    id_map = identity_map(spark, root)
    sources = [
        (clean_purchase_orders(spark, root), "purchase_orders", decimal_cents("TOTALTTC")),
        (clean_invoices(spark, root), "invoices", decimal_cents("TOTALHT")),
        (clean_payments(spark, root), "payments", F.col("AMOUNTINCENTS").try_cast("bigint")),
        (read_table(spark, root, "refunds"), "refunds", decimal_cents("TOTALPRICE")),
    ]
    return cleaning.union_all(
        [reports.remap_reconciliation(fact, id_map, name, "NIC", cents) for fact, name, cents in sources]
    )


def payment_email_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Payments whose payer email differs (case and outer spaces ignored) from the
    email of an account group holding the payment's account id."""
    payments = clean_payments(spark, root).where(F.col("EMAIL").isNotNull())
    payments = payments.select(
        F.col("CLEPAIEMENT").alias("payment_id"), F.col("NIC"), F.col("EMAIL").alias("payment_email")
    )
    pairs = identity.group_pairs(clean_accounts(spark, root)).select(
        F.col("id").alias("NIC"), F.col("email").alias("account_email")
    )
    joined = salted_join(payments, pairs, "NIC")
    differs = identity.normalized_email_key("payment_email") != identity.normalized_email_key("account_email")
    return joined.where(differs).select(
        "payment_id", F.col("NIC").alias("account_id"), "payment_email", "account_email"
    )


# ---------------------------------------------------------------- parents


def _lines_with_parent(spark: SparkSession, root: str, spec) -> DataFrame:
    fk, parent_table, parent_key = spec.parent
    return parents.with_parent(cleaned(spark, root, spec.name), cleaned(spark, root, parent_table), fk, parent_key)


def order_lines_with_parent(spark: SparkSession, root: str) -> DataFrame:
    return _lines_with_parent(spark, root, SPECS["order_lines"])


def invoice_lines_with_parent(spark: SparkSession, root: str) -> DataFrame:
    return _lines_with_parent(spark, root, SPECS["invoice_lines"])


def refund_lines_with_parent(spark: SparkSession, root: str) -> DataFrame:
    return _lines_with_parent(spark, root, SPECS["refund_lines"])


def orphan_line_items(spark: SparkSession, root: str) -> DataFrame:
    frames = []
    for spec in LINE_TABLES:
        fk, parent_table, parent_key = spec.parent
        frames.append(
            parents.orphans(
                cleaned(spark, root, spec.name), cleaned(spark, root, parent_table),
                spec.name, spec.record_key, fk, parent_key,
            )
        )
    return cleaning.union_all(frames)


def invoices_without_order(spark: SparkSession, root: str) -> DataFrame:
    return parents.without_parent(clean_invoices(spark, root), clean_purchase_orders(spark, root), "CLECOMMANDE", "CLECOMMANDE")


def refunds_without_order(spark: SparkSession, root: str) -> DataFrame:
    return parents.without_parent(clean_refunds(spark, root), clean_purchase_orders(spark, root), "ORDERID", "CLECOMMANDE")


# ---------------------------------------------------------------- reports


def _pairs(spark: SparkSession, root: str) -> DataFrame:
    return identity.group_pairs(clean_accounts(spark, root))


def orders_per_customer(spark: SparkSession, root: str) -> DataFrame:
    return reports.orders_per_customer(clean_purchase_orders(spark, root), _pairs(spark, root))


def invoices_per_customer(spark: SparkSession, root: str) -> DataFrame:
    return reports.invoices_per_customer(clean_invoices(spark, root), _pairs(spark, root))


def payments_per_customer(spark: SparkSession, root: str) -> DataFrame:
    return reports.payments_per_customer(clean_payments(spark, root), _pairs(spark, root))


def refunds_per_customer(spark: SparkSession, root: str) -> DataFrame:
    return reports.refunds_per_customer(clean_refunds(spark, root), _pairs(spark, root))


def customer_billing_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.customer_billing_summary(
        clean_purchase_orders(spark, root), clean_invoices(spark, root), clean_payments(spark, root),
        clean_refunds(spark, root), _pairs(spark, root),
    )


def monthly_orders_by_zone(spark: SparkSession, root: str) -> DataFrame:
    return reports.monthly_orders_by_zone(clean_purchase_orders(spark, root))


def late_fact_counts(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.union_all(
        [
            reports.lateness(read_table(spark, root, "purchase_orders"), "purchase_orders", "INTERNALTS", "DATE"),
            reports.lateness(read_table(spark, root, "invoices"), "invoices", "INTERNALTS", "DATE"),
            reports.lateness(read_table(spark, root, "payments"), "payments", "INTERNALTS", "DATE_PAIEMENT"),
        ]
    )


def customer_retention_cohorts(spark: SparkSession, root: str) -> DataFrame:
    return customers.retention_cohorts(clean_purchase_orders(spark, root), _pairs(spark, root))


def products_bought_together(spark: SparkSession, root: str) -> DataFrame:
    bought = customers.products_bought(clean_order_lines(spark, root), clean_purchase_orders(spark, root), _pairs(spark, root))
    return customers.bought_together(bought)


def order_settlement(spark: SparkSession, root: str) -> DataFrame:
    return documents.order_settlement(*[cleaned(spark, root, s.name) for s in FACT_TABLES])


def customer_statements(spark: SparkSession, root: str) -> DataFrame:
    return documents.customer_statements(
        clean_purchase_orders(spark, root), clean_payments(spark, root), clean_refunds(spark, root), _pairs(spark, root)
    )


def document_totals_check(spark: SparkSession, root: str) -> DataFrame:
    tables = {s.name: cleaned(spark, root, s.name) for s in [PURCHASE_ORDERS, INVOICES, REFUNDS, *LINE_TABLES]}
    return documents.document_totals_check(tables, tables)


# ---------------------------------------------------------------- raw export lines


def account_export_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "account_export_lines")


def text_scan_drop_headers(spark: SparkSession, root: str) -> DataFrame:
    return export_lines.drop_headers(account_export_lines(spark, root))


def positional_read(spark: SparkSession, root: str) -> DataFrame:
    return export_lines.positional_accounts(account_export_lines(spark, root))


def malformed_export_lines(spark: SparkSession, root: str) -> DataFrame:
    return export_lines.malformed_lines(account_export_lines(spark, root))


def export_part_inventory(spark: SparkSession, root: str) -> DataFrame:
    return export_lines.part_inventory(account_export_lines(spark, root))


def compact_parts(spark: SparkSession, root: str) -> DataFrame:
    return export_lines.compacted(account_export_lines(spark, root))


# ---------------------------------------------------------------- account graphs


def fork_chain_roots(spark: SparkSession, root: str) -> DataFrame:
    return graph.fork_roots(clean_accounts(spark, root))


def linked_account_components(spark: SparkSession, root: str) -> DataFrame:
    return graph.linked_accounts(clean_accounts(spark, root))


# ---------------------------------------------------------------- people and sketches


def same_person_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Person keys (names and postcode) shared by accounts of two or more emails."""
    accounts = clean_accounts(spark, root).where(
        F.col("NOM").isNotNull() & F.col("PRENOM").isNotNull() & F.col("ZIP").isNotNull()
        & ~identity.is_blank_email("EMAIL")
    )
    grouped = accounts.groupBy(
        F.lower(F.trim("NOM")).alias("nom"), F.lower(F.trim("PRENOM")).alias("prenom"), F.trim("ZIP").alias("zip")
    ).agg(F.count_distinct("EMAIL").alias("n_emails"), F.array_sort(F.collect_set("NIC")).alias("ids"))
    return grouped.where(F.col("n_emails") >= 2)


def approx_distinct_emails_by_country(spark: SparkSession, root: str) -> DataFrame:
    est = sketches.distinct_estimates(clean_accounts(spark, root), F.col("PAYS"), F.col("EMAIL"))
    return est.select(F.col("group").alias("pays"), F.col("estimate").alias("est_emails"))


def approx_order_total_quantiles(spark: SparkSession, root: str) -> DataFrame:
    totals = (decimal_cents("TOTALTTC") / F.lit(100.0)).cast("double")
    est = sketches.quantile_estimates(clean_purchase_orders(spark, root), F.col("ZONE"), totals, [0.5, 0.9, 0.99])
    return est.select(F.col("group").alias("zone"), F.col("q0").alias("p50"), F.col("q1").alias("p90"), F.col("q2").alias("p99"))


def approx_heavy_email_groups(spark: SparkSession, root: str, phi: float = 0.001) -> DataFrame:
    keys = clean_accounts(spark, root).select(identity.exact_email_key().alias("key"))
    return sketches.heavy_hitters(keys, phi).select(F.col("key").alias("email"), F.col("estimate").alias("est_rows"))


# ---------------------------------------------------------------- account matching


def account_match_model(spark: SparkSession, root: str) -> DataFrame:
    """Candidate pairs of accounts with different emails, scored by a model trained
    on pairs whose answer the accounts themselves give."""
    accounts = clean_accounts(spark, root)
    model = matching.train(matching.labeled_pairs(accounts))
    return matching.score(model, matching.candidate_pairs(accounts))
