"""Account graphs: fork chains and connected account sets.

Accounts link to each other in two ways: an account can be split (forked) from
another (``FORKEDFROMNIC``), and accounts can share an email address.  Both
algorithms here are iterative DataFrame jobs whose number of rounds grows with the
logarithm of the graph size, not with its diameter:

* ``fork_roots``: pointer doubling.  Every id points at an ancestor; each round
  replaces the ancestor by the ancestor's ancestor, so round k covers 2^k links.
* ``connected_components``: the large-star / small-star algorithm (Kiveris et al.,
  "Connected Components in MapReduce and Beyond", SoCC 2014).  Email groups are
  entered as stars around their smallest id, never as all pairs of a group.

Each round's result is checkpointed to the session's checkpoint folder
(``spark.checkpoint.dir``), so lineage stays short and a lost executor only
recomputes one round.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from billfold.operators.identity import is_blank_email
from billfold.operators.skew import salted_join


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; in local mode a temporary one is set if none is."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return configured
    if sc.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="billfold-checkpoints-")
        sc.setCheckpointDir(folder)
        return folder
    raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")


def _cut(df: DataFrame) -> DataFrame:
    return df.checkpoint(eager=True)


def order_key(c: Column | str) -> Column:
    """Text whose binary order is (length, text): a zero-padded length, then the id."""
    c = F.col(c) if isinstance(c, str) else c
    return F.concat(F.lpad(F.length(c).cast("string"), 10, "0"), c)


def key_id(k: Column | str) -> Column:
    """The id back from an ``order_key``."""
    k = F.col(k) if isinstance(k, str) else k
    return F.substring(k, 11, 1_000_000_000)


# ------------------------------------------------------------------ fork chains


def fork_roots(accounts: DataFrame, id_col: str = "NIC", parent_col: str = "FORKEDFROMNIC") -> DataFrame:
    """Per distinct id: ``id``, ``root_id`` and ``depth`` along single-parent links.

    An id's parents are the distinct ``parent_col`` values of its rows naming another
    id of ``accounts``.  The chain is followed while each id has exactly one parent;
    an id without parent is a root (depth 0).  Meeting an id with several parents, or
    a cycle, gives NULL root and depth.
    """
    spark = accounts.sparkSession
    ensure_checkpoint_dir(spark)
    nodes = accounts.select(F.col(id_col).alias("id")).distinct()
    links = (
        accounts.select(F.col(id_col).alias("id"), F.col(parent_col).alias("parent"))
        .where(F.col("parent").isNotNull() & (F.col("parent") != F.col("id")))
        .join(nodes.select(F.col("id").alias("parent")), "parent", "left_semi")
        .distinct()
    )
    parents = links.groupBy("id").agg(F.count(F.lit(1)).alias("n"), F.min("parent").alias("p"))
    state = nodes.join(parents, "id", "left").select(
        "id",
        F.when(F.col("n").isNull(), "final").when(F.col("n") == 1, "step").otherwise("bad").alias("kind"),
        F.when(F.col("n").isNull(), F.col("id")).when(F.col("n") == 1, F.col("p")).alias("anc"),
        F.when(F.col("n").isNull(), F.lit(0)).when(F.col("n") == 1, F.lit(1)).cast("bigint").alias("dist"),
    )
    state = _cut(state)
    n_nodes = max(state.count(), 1)
    rounds = 0
    while state.where(F.col("kind") == "step").limit(1).count() > 0:
        if 2**rounds >= n_nodes:
            # After r rounds every active id has followed 2^r links; a chain without
            # a cycle has fewer links than there are ids.
            state = state.select(
                "id",
                F.when(F.col("kind") == "step", "bad").otherwise(F.col("kind")).alias("kind"),
                "anc",
                "dist",
            )
            break
        active = state.where(F.col("kind") == "step")
        targets = state.select(
            F.col("id").alias("anc"), F.col("kind").alias("t_kind"), F.col("anc").alias("t_anc"),
            F.col("dist").alias("t_dist"),
        )
        jumped = salted_join(active, targets, "anc", "inner").select(
            "id",
            F.col("t_kind").alias("kind"),
            F.when(F.col("t_kind") != "bad", F.col("t_anc")).alias("anc"),
            F.when(F.col("t_kind") != "bad", F.col("dist") + F.col("t_dist")).alias("dist"),
        )
        state = _cut(state.where(F.col("kind") != "step").unionByName(jumped))
        rounds += 1
    final = F.col("kind") == "final"
    return state.select(
        "id",
        F.when(final, F.col("anc")).alias("root_id"),
        F.when(final, F.col("dist")).cast("int").alias("depth"),
    )


# ------------------------------------------------------------------ components


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v"))).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    nbrs = _both_ways(edges)
    mins = nbrs.groupBy("u").agg(F.min("v").alias("m"))
    mins = mins.select("u", F.least("u", "m").alias("m"))
    larger = nbrs.where(F.col("v") > F.col("u"))
    return salted_join(larger, mins, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    nbrs = _both_ways(edges)
    smaller = nbrs.where(F.col("v") < F.col("u"))
    mins = smaller.groupBy("u").agg(F.min("v").alias("m"))
    leaves = salted_join(smaller, mins, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    centers = mins.select("u", F.col("m").alias("v"))
    out = leaves.unionByName(centers).where(F.col("u") != F.col("v"))
    return out.distinct()


def _fingerprint(edges: DataFrame) -> tuple:
    row = edges.agg(F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)")).alias("h")).first()
    return (row["n"], row["h"])


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the smallest member of its connected component.

    ``nodes`` has a column ``k`` and ``edges`` columns ``u``, ``v`` of node keys whose
    binary order is the wanted order.  Returns ``k`` and ``component``.
    """
    ensure_checkpoint_dir(nodes.sparkSession)
    current = _cut(edges.where(F.col("u") != F.col("v")).select("u", "v").distinct())
    seen = _fingerprint(current)
    while True:
        current = _cut(_small_star(_cut(_large_star(current))))
        fingerprint = _fingerprint(current)
        if fingerprint == seen:
            break
        seen = fingerprint
    labels = _both_ways(current).groupBy("u").agg(F.min("v").alias("m"))
    labels = labels.select(F.col("u").alias("k"), F.least("u", "m").alias("component"))
    return nodes.join(labels, "k", "left").select("k", F.coalesce("component", "k").alias("component"))


def linked_accounts(accounts: DataFrame, id_col: str = "NIC", email_col: str = "EMAIL", parent_col: str = "FORKEDFROMNIC") -> DataFrame:
    """Per distinct id: ``id``, ``component_id`` and ``component_size``.

    Ids are linked when they have rows with the same non-blank email (exact text),
    or when one's ``parent_col`` names the other.  The component id is the member
    with the shortest text, ties broken by binary order.
    """
    keyed = accounts.select(order_key(id_col).alias("k"), F.col(email_col).alias("e"), F.col(parent_col).alias("p"))
    nodes = keyed.select("k").distinct()
    with_email = keyed.where(~is_blank_email("e"))
    centers = with_email.groupBy("e").agg(F.min("k").alias("c"))
    email_edges = salted_join(with_email.select("e", "k"), centers, "e").select(F.col("k").alias("u"), F.col("c").alias("v"))
    fork_edges = (
        keyed.where(F.col("p").isNotNull())
        .select(F.col("k").alias("u"), order_key("p").alias("v"))
        .join(nodes.select(F.col("k").alias("v")), "v", "left_semi")
    )
    labels = connected_components(nodes, email_edges.unionByName(fork_edges))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return salted_join(labels, sizes, "component").select(
        key_id("k").alias("id"), key_id("component").alias("component_id"), "component_size"
    )
