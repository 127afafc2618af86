"""Skew-aware joins.

Billing data is skewed: one reseller account owns a large share of all facts, one bulk
order holds a large share of all order lines, and one shared email holds many accounts.
A plain shuffle join sends every row of such a key to one task.  ``salted_join``
spreads the rows of a bounded set of hot keys over several buckets and replicates
only those keys' rows of the lookup side, so one shuffle join stays balanced.

The hot-key set is always bounded: it is the top ``top_k`` keys by row count, so it
can be broadcast whatever the size of the data.  Adaptive query execution's skew-join
splitting stays enabled as a second line of defence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HOT_KEYS = 256
SALT_BUCKETS = 32

_HOT = "__hot_key"
_SALT = "__salt"


def hot_keys(df: DataFrame, key: str, top_k: int = HOT_KEYS, weight: Column | None = None) -> DataFrame:
    """The ``top_k`` most frequent non-NULL values of ``key`` (by row count or ``weight``).

    Counting is a partial aggregation, so even a key holding most rows costs one
    combined row per task before the shuffle; the ordered limit keeps ``top_k`` rows.
    """
    agg = F.count(F.lit(1)) if weight is None else F.sum(weight)
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(agg.alias("__n"))
    return counts.orderBy(F.desc("__n"), F.asc(key)).limit(top_k).select(key)


def salted_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    how: str = "inner",
    hot: DataFrame | None = None,
    buckets: int = SALT_BUCKETS,
) -> DataFrame:
    """Equi-join ``left`` and ``right`` on column ``key``, splitting hot keys.

    ``left`` is the large side and may be skewed on ``key``; ``right`` holds few rows
    per key.  Rows without a key match nothing and are spread over all buckets.  ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.  ``hot``
    is a bounded DataFrame with a ``key`` column (default: the top keys of ``left``).
    The result has ``left``'s columns, then ``right``'s other columns, as a join
    ``using`` ``key`` would.
    """
    if hot is None:
        hot = hot_keys(left, key)
    flags = F.broadcast(hot.select(F.col(key).alias(_HOT)).distinct())

    left_cols = left.columns
    salted_left = (
        left.join(flags, left[key] == flags[_HOT], "left")
        .withColumn(
            _SALT,
            F.when(
                F.col(_HOT).isNotNull() | F.col(key).isNull(),
                F.pmod(F.xxhash64(*[F.col(c) for c in left_cols]), F.lit(buckets)),
            ).otherwise(F.lit(0)).cast("int"),
        )
        .drop(_HOT)
    )
    salted_right = (
        right.join(flags, right[key] == flags[_HOT], "left")
        .withColumn(
            _SALT,
            F.explode(
                F.when(F.col(_HOT).isNotNull(), F.sequence(F.lit(0), F.lit(buckets - 1)))
                .otherwise(F.array(F.lit(0)))
            ),
        )
        .drop(_HOT)
    )
    return salted_left.join(salted_right, [key, _SALT], how).drop(_SALT)
