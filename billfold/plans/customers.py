"""How real customers behave: who orders again, and which products they buy together.

A customer is an email group, given as (email, id) pairs of cleaned accounts.  Orders are reduced to the distinct
months or products of each account before they meet the customers, so a reseller with a large
share of all orders is a few rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from billfold.operators.graph import ensure_checkpoint_dir
from billfold.operators.identity import EMAIL, ID
from billfold.operators.skew import salted_join

#: Products of one customer that are paired in one task.
BASKET = 512


def retention_cohorts(orders: DataFrame, pairs: DataFrame) -> DataFrame:
    """Per month of first orders and later month: the customers of the cohort who ordered in it.

    A customer counts once a month.  Months without any order of a cohort have no row.
    """
    dated = orders.where(F.col("DATE").rlike(r"^[0-9]{4}-(0[1-9]|1[0-2])"))
    active = dated.select(F.col("NIC").alias(ID), (F.substring("DATE", 1, 4).cast("int") * 12 + F.substring("DATE", 6, 2).cast("int") - 1).alias("month"))
    months = active.distinct().join(pairs, ID).groupBy(EMAIL).agg(F.collect_set("month").alias("months"))
    first = F.array_min("months")
    counts = (
        months.select(first.alias("first"), F.explode("months").alias("month"))
        .groupBy("first", (F.col("month") - F.col("first")).alias("months_later"))
        .agg(F.count(F.lit(1)).alias("n_customers"))
    )
    size = F.max(F.when(F.col("months_later") == 0, F.col("n_customers"))).over(Window.partitionBy("first"))
    month = F.format_string("%04d-%02d", F.floor(F.col("first") / 12), F.col("first") % 12 + 1)
    return counts.select(month.alias("cohort_month"), "months_later", size.alias("cohort_size"), "n_customers")


def products_bought(lines: DataFrame, orders: DataFrame, pairs: DataFrame) -> DataFrame:
    """Distinct ``email`` and ``product`` of all customers' orders; a bulk order's lines are combined first."""
    sold = lines.where(F.col("PLAN").isNotNull()).select("CLECOMMANDE", F.col("PLAN").alias("product")).distinct()
    placed = orders.where(F.col("NIC").isNotNull()).select("CLECOMMANDE", F.col("NIC").alias(ID)).distinct()
    by_account = salted_join(sold, placed, "CLECOMMANDE").select(ID, "product").distinct()
    return salted_join(by_account, pairs, ID).select(EMAIL, "product").distinct()


def bought_together(bought: DataFrame, basket: int = BASKET) -> DataFrame:
    """Every pair of products that a customer bought both of, with the customers of both, of each, and the lift.

    ``bought`` has distinct rows of ``email`` and ``product``.  A customer's products are dealt to blocks of about
    half a ``basket``, and every two blocks meet by themselves.  So a reseller who buys the whole catalogue is many
    bounded groups, and no task has to pair all of it.
    """
    ensure_checkpoint_dir(bought.sparkSession)
    bought = bought.checkpoint()
    sizes = bought.groupBy(EMAIL).agg(F.ceil(F.count(F.lit(1)) * 2 / basket).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("product"), F.col("blocks")).cast("int")
    placed = salted_join(bought, sizes, EMAIL).withColumn("own", block)
    other = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    met = other.select(EMAIL, "product", "own", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    a, b = met.alias("a"), met.alias("b")
    # Products of one block meet in its own group only, those of two blocks in theirs.
    apart = (F.col("a.own") != F.col("b.own")) | (F.col("a.low") == F.col("a.high"))
    same = [F.col(f"a.{c}") == F.col(f"b.{c}") for c in (EMAIL, "low", "high")]
    together = a.join(b, [*same, F.col("a.product") < F.col("b.product"), apart])
    both = together.groupBy(F.col("a.product").alias("product_a"), F.col("b.product").alias("product_b")).agg(F.count(F.lit(1)).alias("n_both"))
    each = bought.groupBy("product").agg(F.count(F.lit(1)).alias("n"))
    customers = sizes.agg(F.count(F.lit(1))).scalar()
    for side in "ab":
        both = both.join(each.select(F.col("product").alias(f"product_{side}"), F.col("n").alias(f"n_{side}")), f"product_{side}")
    lift = F.col("n_both") * customers.cast("double") / (F.col("n_a").cast("double") * F.col("n_b"))
    return both.select("product_a", "product_b", "n_both", "n_a", "n_b", lift.alias("lift"))
