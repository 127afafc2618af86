"""Properties: key rules against a plain statement of them, and results that do not
depend on how the data is partitioned."""

import collections
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from billfold.functions.keys import literal_key, numeric_key
from billfold.plans import queries

_DECIMAL = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)")


def _numeric(v):
    if v is None or v == "null":
        return False
    t = v.strip(" ")
    return bool(_DECIMAL.fullmatch(t)) and any(ch in "123456789" for ch in t)


def _literal(v):
    return v is not None and v not in ("0", "null")


KEYS = st.one_of(
    st.none(),
    st.sampled_from(["null", "NULL", "0", "00", "0.0", "-0", " 0", "0 ", "", "007", "1e5", ".5", "5."]),
    st.text(alphabet="0123456789.+- anul", max_size=8),
)


@settings(max_examples=60, deadline=None)
@given(st.lists(KEYS, min_size=1, max_size=40))
def test_key_rules_match_their_statement(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [(r["n"], r["l"]) for r in df.select(numeric_key("v").alias("n"), literal_key("v").alias("l")).collect()]
    assert got == [(_numeric(v), _literal(v)) for v in values]


def _rows(df):
    return collections.Counter(tuple(r) for r in df.collect())


def test_cleaning_and_dedup_are_idempotent(spark, odd):
    from billfold.operators import cleaning, identity
    from billfold.plans.tables import SPECS

    once = queries.clean_payments(spark, odd)
    assert _rows(cleaning.clean(once, SPECS["payments"].keys)) == _rows(once)
    survivors = queries.unique_accounts(spark, odd)
    assert _rows(identity.survivors(survivors)) == _rows(survivors)
