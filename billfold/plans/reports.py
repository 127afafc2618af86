"""Customer-level and time-based reports over cleaned exports.

A *customer* is an email group of cleaned accounts.  Facts belong to every group that
holds their account id.  Facts are first aggregated per account id (a partial
aggregation: a reseller id holding a large share of facts is combined inside each
task), then the small per-id table is joined to the (email, id) pairs and
aggregated again per email.  No fact row is shuffled by a hot key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billfold.functions.keys import decimal_cents, export_timestamp, integer_value
from billfold.operators.identity import EMAIL, ID

SECONDS_PER_DAY = 86_400


def per_id(fact: DataFrame, account_column: str, **aggs) -> DataFrame:
    """Aggregate ``fact`` per account id; ``aggs`` maps output names to expressions."""
    return fact.groupBy(F.col(account_column).alias(ID)).agg(*[e.alias(n) for n, e in aggs.items()])


def per_customer(per_id_totals: DataFrame, pairs: DataFrame, **aggs) -> DataFrame:
    """Join per-id totals to (email, id) pairs and aggregate per email."""
    joined = per_id_totals.join(pairs, ID)
    return joined.groupBy(EMAIL).agg(*[e.alias(n) for n, e in aggs.items()])


def orders_per_customer(orders: DataFrame, pairs: DataFrame) -> DataFrame:
    totals = per_id(orders, "NIC", n=F.count(F.lit(1)), cents=F.sum(decimal_cents("TOTALTTC")))
    return per_customer(
        totals, pairs,
        n_ordering_accounts=F.count(F.lit(1)),
        n_orders=F.sum("n").cast("bigint"),
        total_cents=F.sum("cents").cast("bigint"),
    )


def invoices_per_customer(invoices: DataFrame, pairs: DataFrame) -> DataFrame:
    totals = per_id(invoices, "NIC", n=F.count(F.lit(1)), cents=F.sum(decimal_cents("TOTALHT")))
    return per_customer(
        totals, pairs,
        n_invoices=F.sum("n").cast("bigint"),
        total_ht_cents=F.sum("cents").cast("bigint"),
    )


def payments_per_customer(payments: DataFrame, pairs: DataFrame) -> DataFrame:
    done = F.col("ETAT") == "done"
    totals = per_id(
        payments, "NIC",
        n=F.count(F.lit(1)),
        n_done=F.count_if(done),
        cents=F.sum(F.when(done, integer_value("AMOUNTINCENTS"))),
    )
    return per_customer(
        totals, pairs,
        n_payments=F.sum("n").cast("bigint"),
        n_done=F.sum("n_done").cast("bigint"),
        done_amount_cents=F.sum("cents").cast("bigint"),
    )


def refunds_per_customer(refunds: DataFrame, pairs: DataFrame) -> DataFrame:
    totals = per_id(refunds, "NIC", n=F.count(F.lit(1)), cents=F.sum(decimal_cents("TOTALPRICE")))
    return per_customer(
        totals, pairs,
        n_refunds=F.sum("n").cast("bigint"),
        total_price_cents=F.sum("cents").cast("bigint"),
    )


_SUMMARY_MEASURES = ["n_orders", "n_invoices", "n_payments", "n_refunds", "order_ttc_cents", "refund_cents"]


def _measures(fact: DataFrame, account_column: str, **values) -> DataFrame:
    cols = [F.col(account_column).alias(ID)]
    cols += [values.get(m, F.lit(0)).cast("bigint").alias(m) for m in _SUMMARY_MEASURES]
    return fact.select(*cols)


def customer_billing_summary(
    orders: DataFrame, invoices: DataFrame, payments: DataFrame, refunds: DataFrame, pairs: DataFrame
) -> DataFrame:
    """One row per email group with counts and totals over the four fact tables.

    The four facts are unioned into one narrow table of per-row measures and summed
    per id in one partial aggregation; groups without facts get zeros.
    """
    one = F.lit(1)
    measures = (
        _measures(orders, "NIC", n_orders=one, order_ttc_cents=F.coalesce(decimal_cents("TOTALTTC"), F.lit(0)))
        .unionByName(_measures(invoices, "NIC", n_invoices=one))
        .unionByName(_measures(payments, "NIC", n_payments=one))
        .unionByName(_measures(refunds, "NIC", n_refunds=one, refund_cents=F.coalesce(decimal_cents("TOTALPRICE"), F.lit(0))))
    )
    totals = measures.groupBy(ID).agg(*[F.sum(m).alias(m) for m in _SUMMARY_MEASURES])
    joined = pairs.join(totals, ID, "left")
    summary = joined.groupBy(EMAIL).agg(
        F.count(F.lit(1)).alias("n_ids"),
        *[F.coalesce(F.sum(m), F.lit(0)).cast("bigint").alias(m) for m in _SUMMARY_MEASURES],
    )
    return summary.select(
        EMAIL, "n_ids", "n_orders", "n_invoices", "n_payments", "n_refunds", "order_ttc_cents",
        "refund_cents", (F.col("order_ttc_cents") - F.col("refund_cents")).alias("net_cents"),
    )


def monthly_orders_by_zone(orders: DataFrame) -> DataFrame:
    """Order count and TTC total per (month, zone); month is ``YYYY-MM`` of ``DATE``."""
    month = F.when(F.col("DATE").rlike(r"^[0-9]{4}-[0-9]{2}"), F.substring("DATE", 1, 7))
    return orders.groupBy(month.alias("month"), F.col("ZONE").alias("zone")).agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.sum(decimal_cents("TOTALTTC")).cast("bigint").alias("total_ttc_cents"),
    )


def lateness(fact: DataFrame, table_name: str, export_col: str, business_col: str) -> DataFrame:
    """One row: readable rows, rows exported over a day late, and the largest delay."""
    delay = export_timestamp(export_col) - export_timestamp(business_col)
    readable = fact.select(delay.alias("delay")).where(F.col("delay").isNotNull())
    return readable.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("delay") > SECONDS_PER_DAY).alias("n_late"),
        F.max("delay").cast("bigint").alias("max_delay_seconds"),
    ).select(F.lit(table_name).alias("table_name"), "n_rows", "n_late", "max_delay_seconds")


def remap_reconciliation(fact: DataFrame, id_map: DataFrame, table_name: str, account_column: str, cents) -> DataFrame:
    """Rows and amounts of ``fact`` before and after remapping its account column.

    One row: ``rows_in``, ``rows_matched`` (account found in the map), ``rows_out``
    (each matched row once per email group holding its id), ``amount_in_cents`` and
    ``amount_out_cents``.  Facts are aggregated per account id first, so the join only
    sees one row per id.
    """
    totals = per_id(fact, account_column, n=F.count(F.lit(1)), cents=F.sum(cents))
    groups = id_map.groupBy(ID).agg(F.count(F.lit(1)).alias("k"))
    joined = totals.join(groups, ID, "left")
    return joined.agg(
        F.sum("n").cast("bigint").alias("rows_in"),
        F.sum(F.when(F.col("k").isNotNull(), F.col("n"))).cast("bigint").alias("rows_matched"),
        F.sum(F.col("n") * F.coalesce(F.col("k"), F.lit(0))).cast("bigint").alias("rows_out"),
        F.sum("cents").cast("bigint").alias("amount_in_cents"),
        F.sum(F.col("cents") * F.col("k")).cast("bigint").alias("amount_out_cents"),
    ).select(
        F.lit(table_name).alias("table_name"),
        F.coalesce("rows_in", F.lit(0)).alias("rows_in"),
        F.coalesce("rows_matched", F.lit(0)).alias("rows_matched"),
        F.coalesce("rows_out", F.lit(0)).alias("rows_out"),
        "amount_in_cents",
        "amount_out_cents",
    )
