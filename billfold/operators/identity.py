"""Email groups, master election and the identity map.

Accounts that share an email address belong to one customer.  Each group elects one
*master* account id; every other id of the group is a duplicate that the master
replaces.  The election rule is a total order, so every query of a run (and every
incremental update) agrees on the master whatever the partitioning or batching:

    master = the smallest id by (length of the id, id text)

which is numeric order for ids written without leading zeros (``9`` beats ``10``).

By default emails are compared exactly (case and spaces matter) and NULL joins the
empty string in one group, as the export tools did.  ``blank_emails_separate`` keeps
accounts with a missing email apart, and ``normalized_email_key`` folds case and outer
spaces.

All elections are partial aggregations (``min`` over a struct), never a window over
a group, so a group holding a large share of all accounts is combined inside each
task before its single row is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billfold.operators.skew import HOT_KEYS, salted_join

EMAIL = "email"
ID = "id"
MASTER = "master_id"


def exact_email_key(email: Column | str = "EMAIL") -> Column:
    """Group key comparing emails exactly; NULL joins ''."""
    email = F.col(email) if isinstance(email, str) else email
    return F.coalesce(email, F.lit(""))


def is_blank_email(email: Column | str = "EMAIL") -> Column:
    """NULL, or '' / 'null' after trimming outer spaces."""
    email = F.col(email) if isinstance(email, str) else email
    return email.isNull() | F.trim(email).isin("", "null")


def normalized_email_key(email: Column | str = "EMAIL") -> Column:
    """Email trimmed of outer spaces and lower-cased."""
    email = F.col(email) if isinstance(email, str) else email
    return F.lower(F.trim(email))


def election_order(id_col: Column | str = "NIC", order_by: list[Column] | None = None) -> Column:
    """The struct whose minimum is the master: (``order_by``..., length, id).

    ``order_by`` puts business columns first, such as the creation date to keep the
    oldest account; NULLs sort first in a minimum, so wrap such columns in
    ``coalesce`` when a missing value should lose.  Without it the rule is
    (length, id).
    """
    id_col = F.col(id_col) if isinstance(id_col, str) else id_col
    first = [c.alias(f"k{i}") for i, c in enumerate(order_by or [])]
    return F.struct(*first, F.length(id_col).alias("len"), id_col.alias("id"))


def group_pairs(accounts: DataFrame, id_col: str = "NIC", key: Column | None = None) -> DataFrame:
    """Distinct (email group, id) pairs of cleaned accounts: columns ``email``, ``id``."""
    key = exact_email_key() if key is None else key
    return accounts.select(key.alias(EMAIL), F.col(id_col).alias(ID)).distinct()


def masters(
    accounts: DataFrame, id_col: str = "NIC", key: Column | None = None, order_by: list[Column] | None = None
) -> DataFrame:
    """One row per email group: ``email``, ``master_id`` and ``n_rows`` (account rows)."""
    key = exact_email_key() if key is None else key
    return (
        accounts.groupBy(key.alias(EMAIL))
        .agg(
            F.min(election_order(id_col, order_by)).alias("__m"),
            F.count(F.lit(1)).alias("n_rows"),
        )
        .select(EMAIL, F.col("__m.id").alias(MASTER), "n_rows")
    )


def heavy_groups(master_table: DataFrame, top_k: int = HOT_KEYS) -> DataFrame:
    """The ``top_k`` largest groups of a ``masters`` table: a bounded hot-key set."""
    return master_table.orderBy(F.desc("n_rows"), F.asc(EMAIL)).limit(top_k).select(EMAIL)


def identity_map(
    accounts: DataFrame, id_col: str = "NIC", key: Column | None = None, order_by: list[Column] | None = None
) -> DataFrame:
    """One row per distinct (id, email group): ``id``, ``email``, ``master_id``.

    Pairs are joined to their group's master on the email.  The groups holding most
    accounts are salted across buckets so a shared email never lands on one task.
    """
    pairs = group_pairs(accounts, id_col, key)
    if order_by:
        m = masters(accounts, id_col, key, order_by)
    else:
        # Masters come from the deduplicated pairs, so the accounts are scanned once.
        m = pairs.groupBy(EMAIL).agg(
            F.min(election_order(ID)).alias("__m"), F.count(F.lit(1)).alias("n_rows")
        ).select(EMAIL, F.col("__m.id").alias(MASTER), "n_rows")
    joined = salted_join(pairs, m.select(EMAIL, MASTER), EMAIL, "inner", hot=heavy_groups(m))
    return joined.select(ID, EMAIL, MASTER)


def email_masters(accounts: DataFrame, id_col: str = "NIC", order_by: list[Column] | None = None) -> DataFrame:
    """``email``, ``master_id`` per group."""
    return masters(accounts, id_col, order_by=order_by).select(EMAIL, MASTER)


def moved_ids(id_map: DataFrame) -> DataFrame:
    """Rows of the identity map whose id is replaced by another id."""
    return id_map.where(F.col(ID) != F.col(MASTER))


def email_groups(accounts: DataFrame, id_col: str = "NIC") -> DataFrame:
    """Per group: ``email``, ``ids`` (every row's id, ascending), ``n_rows``, ``n_ids``.

    The id list is the requested output, so its size is the group's size; it is
    built by a partial ``collect_list`` whose per-task buffers are merged once.
    """
    grouped = accounts.groupBy(exact_email_key().alias(EMAIL)).agg(
        F.sort_array(F.collect_list(F.col(id_col))).alias("ids"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(F.col(id_col)).alias("n_ids"),
    )
    return grouped.select(EMAIL, "ids", "n_rows", "n_ids")


def id_conflicts(accounts: DataFrame, id_col: str = "NIC") -> DataFrame:
    """Ids found under two or more email groups: ``id``, ``n_groups``, ``emails``."""
    pairs = group_pairs(accounts, id_col)
    return (
        pairs.groupBy(ID)
        .agg(F.count(F.lit(1)).alias("n_groups"), F.sort_array(F.collect_list(EMAIL)).alias("emails"))
        .where(F.col("n_groups") >= 2)
        .select(ID, "n_groups", "emails")
    )


def survivors(
    accounts: DataFrame,
    id_col: str = "NIC",
    group_cols: list[Column] | None = None,
    merged_ids: bool = False,
    order_by: list[Column] | None = None,
) -> DataFrame:
    """One whole, unchanged account row per group: the row of the group's master.

    The row is the minimum of (election order, every column), so the master wins and
    ties between copies of its rows are broken deterministically.  With
    ``merged_ids`` a last column lists the group's other distinct ids, ascending.
    """
    group_cols = [exact_email_key().alias("__g")] if group_cols is None else group_cols
    columns = accounts.columns
    best = F.min(F.struct(election_order(id_col, order_by).alias("__o"), F.struct(*columns).alias("__r")))
    aggs = [best.alias("__b")]
    if merged_ids:
        aggs.append(F.collect_set(F.col(id_col)).alias("__ids"))
    grouped = accounts.groupBy(*group_cols).agg(*aggs)
    out = [F.col(f"__b.__r.{c}").alias(c) for c in columns]
    if merged_ids:
        master = F.col(f"__b.__r.{id_col}")
        out.append(F.array_sort(F.array_remove(F.col("__ids"), master)).alias("merged_ids"))
    return grouped.select(*out)


def blank_separate_group(id_col: str = "NIC") -> list[Column]:
    """Group columns that never merge accounts whose email is blank."""
    blank = is_blank_email()
    return [
        F.when(blank, F.lit(None)).otherwise(F.col("EMAIL")).alias("__g"),
        F.when(blank, F.col(id_col)).alias("__gid"),
    ]


def normalized_group(id_col: str = "NIC") -> list[Column]:
    """Group columns folding case and outer spaces; blank keys stay per id."""
    key = normalized_email_key()
    blank = key.isNull() | key.isin("", "null")
    return [
        F.when(blank, F.lit(None)).otherwise(key).alias("__g"),
        F.when(blank, F.col(id_col)).alias("__gid"),
    ]


def group_sizes(accounts: DataFrame, id_col: str = "NIC") -> DataFrame:
    """Per group: ``email``, ``n_rows`` and ``n_ids`` (distinct ids)."""
    return accounts.groupBy(exact_email_key().alias(EMAIL)).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct(F.col(id_col)).alias("n_ids")
    )
