"""Customer behaviour and what is owed, on small tables made up for the tests with results worked out by hand."""

import random
from collections import defaultdict
from itertools import combinations

import pytest

from billfold.plans import customers, documents
from billfold.plans.tables import SPECS

PAIRS = [("a@x", "1"), ("a@x", "2"), ("b@x", "3"), ("", "4"), ("b@x", "2")]


def _table(spark, name, *rows):
    """Rows of a table given by a few columns; the others are NULL."""
    columns = SPECS[name].columns
    return spark.createDataFrame([tuple(r.get(c) for c in columns) for r in rows], ", ".join(f"{c} string" for c in columns))


@pytest.fixture(scope="module")
def pairs(spark):
    return spark.createDataFrame(PAIRS, "email string, id string")


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_cohorts_count_each_customer_once_a_month(spark, pairs):
    dates = [("1", "2015-12-31 23:59:59"), ("2", "2016-02-01"), ("2", "2016-02-03"), ("3", "2015-12-01"), ("4", "2016-02-09"), ("1", "x"), ("1", "2015-13-01"), ("9", "2014-01-01"), ("4", None)]
    orders = _table(spark, "purchase_orders", *[{"NIC": n, "DATE": d} for n, d in dates * 2])
    # Account 2 belongs to both a@x and b@x.
    expected = [("2015-12", 0, 2, 2), ("2015-12", 2, 2, 2), ("2016-02", 0, 1, 1)]
    assert _rows(customers.retention_cohorts(orders, pairs)) == expected
    assert _rows(customers.retention_cohorts(orders.limit(0), pairs)) == []


def test_products_of_merged_accounts_count_together(spark, pairs):
    orders = _table(spark, "purchase_orders", *[{"CLECOMMANDE": o, "NIC": n} for o, n in [("10", "1"), ("11", "2"), ("12", "3"), ("13", "4"), ("14", "9"), ("15", None)] * 2])
    lines = _table(spark, "order_lines", *[
        {"CLECOMMANDE": o, "PLAN": p} for o, p in
        [("10", "B"), ("11", "a"), ("12", "B"), ("13", "B"), ("13", None), ("14", "a"), ("14", "B"), ("15", "c"), ("99", "c"), ("13", "")] * 2
    ])
    bought = customers.products_bought(lines, orders, pairs)
    assert _rows(bought) == [("", ""), ("", "B"), ("a@x", "B"), ("a@x", "a"), ("b@x", "B"), ("b@x", "a")]
    assert _rows(customers.bought_together(bought)) == [("", "B", 1, 1, 3, 1.0), ("B", "a", 2, 3, 2, 1.0)]


@pytest.mark.parametrize("basket", [2, 8, 1000])
def test_every_pair_counts_once_however_baskets_are_cut(spark, basket):
    rnd = random.Random(2)
    catalogue = [f"p{i}" for i in range(40)]
    baskets = {f"c{i}": set(rnd.sample(catalogue, rnd.choice([1, 2, 5]))) for i in range(40)} | {"reseller": set(catalogue)}
    both, each = defaultdict(int), defaultdict(int)
    for products in baskets.values():
        for p in products:
            each[p] += 1
        for pair in combinations(sorted(products), 2):
            both[pair] += 1
    bought = spark.createDataFrame([(c, p) for c, ps in baskets.items() for p in ps], "email string, product string")
    found = {(r.product_a, r.product_b): r for r in customers.bought_together(bought, basket).collect()}
    assert {k: r.n_both for k, r in found.items()} == both
    for (a, b), r in found.items():
        assert (r.n_a, r.n_b) == (each[a], each[b]) and r.lift == pytest.approx(both[a, b] * len(baskets) / each[a] / each[b])


def test_settlement_counts_copies_once_and_loses_no_amount(spark):
    orders = _table(spark, "purchase_orders", *[{"CLECOMMANDE": "1", "TOTALTTC": "10.50", "ZONE": z} for z in ("x", "x", "y", "", None, None)], {"CLECOMMANDE": "2", "TOTALTTC": "?"})
    invoices = _table(spark, "invoices", {"CLECOMMANDE": "1", "TYPE": "invoice", "TOTALHT": "8"}, {"CLECOMMANDE": "5", "TYPE": "quote", "TOTALHT": "7"})
    payments = _table(spark, "payments", *[{"BC": b, "ETAT": e, "AMOUNTINCENTS": a} for b, e, a in [("1", "done", "1000"), ("1", "failed", "5"), (None, "done", "3"), (None, "done", "3"), ("", "done", "-4")]])
    refunds = _table(spark, "refunds", {"ORDERID": None, "TOTALPRICEWITHVAT": "0.07"}, {"ORDERID": "1 ", "TOTALPRICEWITHVAT": "1"})
    assert _rows(documents.order_settlement(orders, invoices, payments, refunds)) == sorted([
        ("1", 4, 4200, 800, 1000, 0, 3200), ("2", 1, 0, 0, 0, 0, 0), ("5", 0, 0, 0, 0, 0, 0), (None, 0, 0, 0, 3, 7, 4), ("", 0, 0, 0, -4, 0, 4), ("1 ", 0, 0, 0, 0, 100, 100),
    ], key=repr)


def test_documents_are_compared_with_their_lines(spark):
    tables = {name: _table(spark, name) for name in ("invoices", "invoice_lines", "refunds")}
    tables["purchase_orders"] = _table(spark, "purchase_orders", *[{"CLECOMMANDE": "1", "TOTALHT": "10"}] * 2, {"CLECOMMANDE": "2", "TOTALHT": "x"})
    tables["order_lines"] = _table(spark, "order_lines", *[
        {"CLE": c, "CLECOMMANDE": o, "QUANTITE": q, "PRIXUNITAIREHT": p} for c, o, q, p in
        [("1", "1", "3", "3.33"), ("1", "1", "3", "3.33"), ("2", "1", "1", "0.02"), ("3", "1", None, "5"), ("4", "7", "-1", "2")]
    ])
    tables["refund_lines"] = _table(spark, "refund_lines", {"REFUNDID": "1", "TOTALPRICE": "4"})
    assert _rows(documents.document_totals_check(tables, tables)) == [
        ("purchase_orders", "1", 1, 3, 1000, 1001, -1), ("purchase_orders", "2", 1, 0, 0, 0, 0),
        ("purchase_orders", "7", 0, 1, 0, -200, 200), ("refunds", "1", 0, 1, 0, 400, -400),
    ]


def test_statements_carry_the_balance_over_days_and_accounts(spark, pairs):
    orders = _table(spark, "purchase_orders", *[
        {"NIC": n, "CLECOMMANDE": k, "DATE": d, "TOTALTTC": t} for n, k, d, t in
        [("1", "o1", "2016-01-01 10:00:00", "10"), ("2", "o2", "2016-01-01 09:00:00", "1"), ("4", "o3", None, "2"), ("4", "o4", "", "3"), ("9", "o5", "2016", "4")]
    ])
    payments = _table(spark, "payments", *[
        {"NIC": "1", "CLEPAIEMENT": k, "DATE_DONE": d, "ETAT": e, "AMOUNTINCENTS": a} for k, d, e, a in
        [("p1", "2016-01-01 10:00:00", "done", "400"), ("p2", "2016-01-02", "open", "1"), ("p3", "2015-12-31", "done", "?")]
    ])
    refunds = _table(spark, "refunds", *[{"NIC": "1", "ID": "r1", "DATE": "2016-02-01", "TOTALPRICEWITHVAT": "0.5"}] * 2)
    expected = [
        ("a@x", "payment", "p3", "2015-12-31", 0, 0), ("a@x", "order", "o2", "2016-01-01 09:00:00", 100, 100),
        ("a@x", "order", "o1", "2016-01-01 10:00:00", 1000, 700), ("a@x", "payment", "p1", "2016-01-01 10:00:00", -400, 700),
        ("a@x", "refund", "r1", "2016-02-01", 50, 750), ("b@x", "order", "o2", "2016-01-01 09:00:00", 100, 100),
        ("", "order", "o3", None, 200, 200), ("", "order", "o4", "", 300, 500),
    ]
    assert _rows(documents.customer_statements(orders, payments, refunds, pairs)) == sorted(expected, key=repr)
