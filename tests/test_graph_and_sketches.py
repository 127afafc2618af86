"""Fork chains, connected components and sketches against brute-force answers."""

import collections

from pyspark.sql import functions as F

from billfold.operators import graph
from billfold.plans import queries

# Made-up accounts: NIC, FORKEDFROMNIC, EMAIL
FORKS = [
    ("1", None, "a@x"), ("2", "1", "b@x"), ("3", "2", "c@x"), ("4", "3", "d@x"),  # a chain
    ("5", "6", "e@x"), ("6", "5", "f@x"),  # a cycle
    ("7", "5", "g@x"),  # leads into the cycle
    ("8", "1", "h@x"), ("8", "2", "h@x"),  # two parents
    ("9", "8", "i@x"),  # below two parents
    ("10", "10", "a@x"),  # names itself: no parent
    ("11", "404", None),  # parent that does not exist
]


def test_fork_roots(spark):
    df = spark.createDataFrame(FORKS, "NIC string, FORKEDFROMNIC string, EMAIL string")
    got = {r["id"]: (r["root_id"], r["depth"]) for r in graph.fork_roots(df).collect()}
    assert got["1"] == ("1", 0) and got["4"] == ("1", 3) and got["2"] == ("1", 1)
    assert got["5"] == (None, None) and got["6"] == (None, None) and got["7"] == (None, None)
    assert got["8"] == (None, None) and got["9"] == (None, None)
    assert got["10"] == ("10", 0) and got["11"] == ("11", 0)


def _brute_components(rows):
    ids = {r[0] for r in rows}
    parent = {i: i for i in ids}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    def union(a, b):
        parent[find(a)] = find(b)

    by_email = collections.defaultdict(list)
    for nic, fork, email in rows:
        if email is not None and email.strip() not in ("", "null"):
            by_email[email].append(nic)
        if fork in ids and fork != nic:
            union(nic, fork)
    for members in by_email.values():
        for m in members[1:]:
            union(members[0], m)
    groups = collections.defaultdict(set)
    for i in ids:
        groups[find(i)].add(i)
    out = {}
    for members in groups.values():
        label = min(members, key=lambda s: (len(s), s))
        for m in members:
            out[m] = (label, len(members))
    return out


def test_components_match_union_find(spark):
    rows = FORKS + [("12", None, "a@x"), ("13", None, " null "), ("14", None, "e@x"), ("15", None, "z@x")]
    df = spark.createDataFrame(rows, "NIC string, FORKEDFROMNIC string, EMAIL string")
    got = {r["id"]: (r["component_id"], r["component_size"]) for r in graph.linked_accounts(df).collect()}
    assert got == _brute_components(rows)


def test_distinct_estimates_within_five_percent(spark, sf01):
    est = {r["pays"]: r["est_emails"] for r in queries.approx_distinct_emails_by_country(spark, sf01).collect()}
    exact = {
        r["PAYS"]: r["n"]
        for r in queries.clean_accounts(spark, sf01).groupBy("PAYS").agg(F.countDistinct("EMAIL").alias("n")).collect()
    }
    assert set(est) == set(exact)
    for k, n in exact.items():
        assert abs(est[k] - n) <= 0.05 * n, k


def test_quantiles_within_one_percent_rank(spark, sf01):
    est = {r["zone"]: r for r in queries.approx_order_total_quantiles(spark, sf01).collect()}
    orders = queries.clean_purchase_orders(spark, sf01)
    values = collections.defaultdict(list)
    for r in orders.select("ZONE", (F.col("TOTALTTC").try_cast("decimal(20,2)")).cast("double").alias("v")).collect():
        if r["v"] is not None:
            values[r["ZONE"]].append(r["v"])
    assert set(est) == set(values)
    for zone, vs in values.items():
        vs.sort()
        n = len(vs)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            x = est[zone][col]
            ranks = [i for i, v in enumerate(vs, start=1) if v == x]
            assert ranks, (zone, col)
            target = q * n
            assert min(abs(r - target) for r in ranks) <= max(0.01 * n, 1), (zone, col)


def test_heavy_groups_meet_the_bounds(spark, sf01):
    est = {r["email"]: r["est_rows"] for r in queries.approx_heavy_email_groups(spark, sf01).collect()}
    accounts = queries.clean_accounts(spark, sf01)
    n = accounts.count()
    exact = {r["e"]: r["c"] for r in accounts.groupBy(F.coalesce("EMAIL", F.lit("")).alias("e")).agg(F.count("*").alias("c")).collect()}
    for e, c in exact.items():
        if c >= 0.001 * n:
            assert e in est
    for e, c in est.items():
        assert exact[e] >= 0.0005 * n
        assert abs(c - exact[e]) <= 0.0005 * n
