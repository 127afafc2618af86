"""What is owed: orders against their invoices, payments and refunds, and documents against their lines.

Exports repeat rows, so rows that are equal in every column count once.  Facts of all tables are
first reduced to their key and amounts, with a fingerprint of the whole row, so that finding
repeats shuffles a few numbers instead of long texts.  Sums are then combined inside each task before
the shuffle, so a bulk order with a tenth of all lines is one row per task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from billfold.functions.keys import decimal_cents, integer_value
from billfold.operators.identity import EMAIL, ID
from billfold.operators.skew import salted_join

SETTLED = ["n_orders", "ordered_cents", "invoiced_ht_cents", "paid_cents", "refunded_cents"]
COMPARED = ["n_documents", "n_lines", "document_cents", "lines_cents"]


def fingerprint(columns: list[str]) -> Column:
    """128 bits that tell rows apart; NULL and empty text differ."""
    return F.unhex(F.md5(F.to_json(F.struct(*columns))))


def _facts(table: DataFrame, name: str, measures: list[str], **values: Column) -> DataFrame:
    """``table`` as rows of other columns and ``measures``, those without a value being 0, repeats included."""
    others = [v.alias(k) for k, v in values.items() if k not in measures]
    sums = [F.coalesce(values.get(m, F.lit(0)), F.lit(0)).cast("bigint").alias(m) for m in measures]
    return table.select(F.lit(name).alias("table_name"), *others, *sums, fingerprint(table.columns).alias("__row"))


def _once(facts: list[DataFrame]) -> DataFrame:
    """All facts, repeated rows of a table counted once."""
    return reduce(DataFrame.unionByName, facts).distinct().drop("__row")


def order_settlement(orders: DataFrame, invoices: DataFrame, payments: DataFrame, refunds: DataFrame) -> DataFrame:
    """One row per order id named in any table, NULL being one id: what was ordered, invoiced, paid, refunded and is owed.

    Only invoices proper and completed payments count; rows of other kinds still name their order.
    """
    facts = _once([
        _facts(orders, "orders", SETTLED, order_id=F.col("CLECOMMANDE"), n_orders=F.lit(1), ordered_cents=decimal_cents("TOTALTTC")),
        _facts(invoices, "invoices", SETTLED, order_id=F.col("CLECOMMANDE"),
               invoiced_ht_cents=F.when(F.col("TYPE") == "invoice", decimal_cents("TOTALHT"))),
        _facts(payments, "payments", SETTLED, order_id=F.col("BC"), paid_cents=F.when(F.col("ETAT") == "done", integer_value("AMOUNTINCENTS"))),
        _facts(refunds, "refunds", SETTLED, order_id=F.col("ORDERID"), refunded_cents=decimal_cents("TOTALPRICEWITHVAT")),
    ])
    sums = facts.groupBy("order_id").agg(*[F.sum(m).alias(m) for m in SETTLED])
    owed = F.col("ordered_cents") - F.col("paid_cents") + F.col("refunded_cents")
    return sums.withColumn("owed_cents", owed)


def line_cents(quantity: str, price: str) -> Column:
    """Quantity times price in cents; NULL if either is unreadable."""
    product = F.col(quantity).try_cast("decimal(18,4)") * F.col(price).try_cast("decimal(18,4)")
    return F.round(product * 100).try_cast("bigint")


def document_totals_check(documents: dict[str, DataFrame], lines: dict[str, DataFrame]) -> DataFrame:
    """One row per document named in a table of documents or in that of its lines: both sums, and by how much they differ.

    ``documents`` and ``lines`` hold cleaned tables by name.
    """
    amounts = {"purchase_orders": ("CLECOMMANDE", "TOTALHT"), "invoices": ("CLEFACTURE", "TOTALHT"), "refunds": ("ID", "TOTALPRICE")}
    line_amounts = {
        "order_lines": ("purchase_orders", "CLECOMMANDE", line_cents("QUANTITE", "PRIXUNITAIREHT")),
        "invoice_lines": ("invoices", "CLEFACTURE", decimal_cents("TOTALHT")),
        "refund_lines": ("refunds", "REFUNDID", decimal_cents("TOTALPRICE")),
    }
    facts = [
        _facts(documents[name], name, COMPARED, document_id=F.col(key), n_documents=F.lit(1), document_cents=decimal_cents(amount))
        for name, (key, amount) in amounts.items()
    ]
    facts += [
        _facts(lines[name], table, COMPARED, document_id=F.col(key), n_lines=F.lit(1), lines_cents=cents)
        for name, (table, key, cents) in line_amounts.items()
    ]
    sums = _once(facts).groupBy("table_name", "document_id").agg(*[F.sum(m).alias(m) for m in COMPARED])
    return sums.withColumn("difference_cents", F.col("document_cents") - F.col("lines_cents"))


def customer_statements(orders: DataFrame, payments: DataFrame, refunds: DataFrame, pairs: DataFrame) -> DataFrame:
    """Every order, completed payment and refund of each customer, with the balance owed after its time.

    ``pairs`` holds the customers' emails and account ids.  Entries of the same time share a balance.  It is the
    sum of the days before and of the day's own times, so that neither step orders more than a customer's
    days or one day's seconds.  Times are compared as text, NULL first.
    """
    def entries(table: DataFrame, kind: str, key: str, time: str, cents: Column) -> DataFrame:
        return _facts(table, kind, ["amount_cents"], entry_key=F.col(key), entry_time=F.col(time), amount_cents=cents, id=F.col("NIC"))

    facts = _once([
        entries(orders, "order", "CLECOMMANDE", "DATE", decimal_cents("TOTALTTC")),
        entries(payments.where(F.col("ETAT") == "done"), "payment", "CLEPAIEMENT", "DATE_DONE", -integer_value("AMOUNTINCENTS")),
        entries(refunds, "refund", "ID", "DATE", decimal_cents("TOTALPRICEWITHVAT")),
    ]).withColumnRenamed("table_name", "entry_type")
    owned = salted_join(facts, pairs.select(ID, EMAIL), ID).drop(ID)
    # NULL times sort first; a struct joins them too.
    owned = owned.withColumn("__at", F.struct("email", "entry_time"))
    sums = owned.groupBy("__at").agg(F.sum("amount_cents").alias("cents"))
    sums = sums.withColumn("__day", F.struct("__at.email", F.substring("__at.entry_time", 1, 10).alias("day")))
    by_time = Window.partitionBy("__day").orderBy("__at.entry_time")
    by_day = Window.partitionBy("__day.email").orderBy("__day.day").rowsBetween(Window.unboundedPreceding, -1)
    earlier = sums.groupBy("__day").agg(F.sum("cents").alias("cents")).select("__day", F.sum("cents").over(by_day).alias("earlier"))
    balances = (
        sums.withColumn("today", F.sum("cents").over(by_time)).join(earlier, "__day")
        .select("__at", (F.coalesce("earlier", F.lit(0)) + F.col("today")).alias("balance_cents"))
    )
    return salted_join(owned, balances, "__at").select("email", "entry_type", "entry_key", "entry_time", "amount_cents", "balance_cents")
