"""Approximate summaries computed in one pass with bounded memory per task.

* ``distinct_estimates``: HyperLogLog++ (``approx_count_distinct``) per group.  Each
  task keeps one fixed-size register array per group and the arrays are merged after
  the shuffle, so memory does not grow with the number of distinct values.
* ``quantile_estimates``: Spark's ``percentile_approx`` (a Greenwald-Khanna style
  summary) per group; ``accuracy`` bounds the rank error to count / accuracy.
* ``heavy_hitters``: keys holding at least a fraction ``phi`` of all rows.  Each task
  counts its own partition and ships only keys above ``phi / 4`` of that partition's
  rows, at most ``4 / phi`` keys, plus its row count.  A key above ``phi`` of all rows
  must be above that share in at least one partition, so it is always found; its
  estimate is the sum of the shipped counts, which is never too high and too low by
  less than ``phi / 4`` of all rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType


def distinct_estimates(df: DataFrame, group: Column, value: Column, rsd: float = 0.01) -> DataFrame:
    """``group`` and ``estimate``: approximate distinct non-NULL ``value`` per group."""
    return df.groupBy(group.alias("group")).agg(
        F.approx_count_distinct(value, rsd=rsd).cast("double").alias("estimate")
    )


def quantile_estimates(
    df: DataFrame, group: Column, value: Column, quantiles: list[float], accuracy: int = 10_000
) -> DataFrame:
    """``group`` and one column ``q0``, ``q1``... per requested quantile (NULL values skipped)."""
    summary = df.where(value.isNotNull()).groupBy(group.alias("group")).agg(
        F.percentile_approx(value, quantiles, accuracy).alias("__q")
    )
    return summary.select("group", *[F.col("__q")[i].alias(f"q{i}") for i in range(len(quantiles))])


_PARTIAL = StructType(
    [StructField("key", StringType()), StructField("n", LongType()), StructField("is_total", BooleanType())]
)


def _local_heavy(share: float):
    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: pd.Series | None = None
        total = 0
        for batch in batches:
            total += len(batch)
            c = batch["key"].value_counts(dropna=False)
            counts = c if counts is None else counts.add(c, fill_value=0)
        if counts is None:
            return
        kept = counts[counts >= share * total]
        yield pd.DataFrame(
            {
                "key": list(kept.index) + [None],
                "n": list(kept.astype("int64").values) + [total],
                "is_total": [False] * len(kept) + [True],
            }
        )

    return summarize


def heavy_hitters(keys: DataFrame, phi: float) -> DataFrame:
    """Keys (column ``key``, non-NULL) with at least ``phi`` of all rows: ``key``, ``estimate``.

    Every key at or above ``phi`` of the rows appears; no key below ``phi / 2``
    appears; each estimate is within ``phi / 4`` of all rows below the true count.
    """
    share = phi / 4.0
    partial = keys.select("key").mapInPandas(_local_heavy(share), _PARTIAL)
    totals = partial.groupBy("key", "is_total").agg(F.sum("n").alias("n"))
    n_rows = totals.where(F.col("is_total")).agg(F.sum("n").alias("n")).select("n").scalar()
    return totals.where(~F.col("is_total") & (F.col("n") >= F.lit(3.0 * share) * n_rows)).select(
        "key", F.col("n").cast("bigint").alias("estimate")
    )
