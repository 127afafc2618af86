"""Every query with reference SQL returns the same rows as DuckDB running that SQL."""

import pytest

from billfold.plans import queries
from billfold.plans.reference_sql import REFERENCE_SQL
from tests.compare import assert_same_rows

TABLES = [
    "accounts", "purchase_orders", "invoices", "payments", "refunds", "order_lines",
    "invoice_lines", "refund_lines", "account_export_lines",
]


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_matches_reference_sf0001(spark, sf001, name):
    df = getattr(queries, name)(spark, sf001)
    assert_same_rows(df, REFERENCE_SQL[name], sf001, TABLES)


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_matches_reference_odd_rows(spark, odd, name):
    df = getattr(queries, name)(spark, odd)
    assert_same_rows(df, REFERENCE_SQL[name], odd, TABLES)
