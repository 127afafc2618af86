"""Key cleaning: keep rows whose keys are present, quarantine the others, report losses.

Every function takes the key columns as ``(column, rule)`` pairs (see
``billfold.functions.keys``) so the same code cleans any export table.  Cleaning keeps
every column and every repeated row; it only filters.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billfold.functions.keys import (
    LITERAL,
    NUMERIC,
    all_keys_pass,
    is_decimal_text,
    is_zero_text,
    key_rule,
    literal_key,
    numeric_key,
)

Keys = list[tuple[str, str]]


def clean(df: DataFrame, keys: Keys) -> DataFrame:
    """Rows of ``df`` whose every key passes its rule."""
    return df.where(all_keys_pass(keys))


def rejected(df: DataFrame, keys: Keys) -> DataFrame:
    """Rows of ``df`` that cleaning removes (the complement of ``clean``)."""
    return df.where(~all_keys_pass(keys))


def _in_column_order(df: DataFrame, keys: Keys) -> Keys:
    position = {c: i for i, c in enumerate(df.columns)}
    return sorted(keys, key=lambda k: position[k[0]])


def quarantine(df: DataFrame, table_name: str, keys: Keys) -> DataFrame:
    """Removed rows with the key columns they failed and their whole content.

    Columns: ``table_name``, ``failed_columns`` (failing keys in table column order)
    and ``record``, a map from every column name to its value, NULLs included.
    """
    ordered = _in_column_order(df, keys)
    failed = F.filter(
        F.array(*[F.when(~key_rule(c, r), F.lit(c)) for c, r in ordered]),
        lambda x: x.isNotNull(),
    )
    record = F.map_from_arrays(
        F.array(*[F.lit(c) for c in df.columns]),
        F.array(*[F.col(c).cast("string") for c in df.columns]),
    )
    return rejected(df, keys).select(
        F.lit(table_name).alias("table_name"),
        failed.alias("failed_columns"),
        record.alias("record"),
    )


def row_counts(df: DataFrame, table_name: str, keys: Keys) -> DataFrame:
    """One row: ``table_name``, ``rows_in`` and ``rows_kept``, from one scan."""
    return df.agg(
        F.count(F.lit(1)).alias("rows_in"),
        F.count_if(all_keys_pass(keys)).alias("rows_kept"),
    ).select(F.lit(table_name).alias("table_name"), "rows_in", "rows_kept")


def key_failures(df: DataFrame, table_name: str, keys: Keys) -> DataFrame:
    """One row per key column: how many rows fail that column's rule.

    All key columns are counted in a single aggregation over the table, then
    unpivoted into ``table_name, key_column, rule, rows_in, rows_failing``.
    """
    aggs = [F.count(F.lit(1)).alias("rows_in")]
    aggs += [F.count_if(~key_rule(c, r)).alias(f"f{i}") for i, (c, r) in enumerate(keys)]
    totals = df.agg(*aggs)
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("key_column"),
                    F.lit(r).alias("rule"),
                    F.col(f"f{i}").alias("rows_failing"),
                )
                for i, (c, r) in enumerate(keys)
            ]
        )
    )
    return totals.select(F.lit(table_name).alias("table_name"), "rows_in", rows.alias("k")).select(
        "table_name", "k.key_column", "k.rule", "rows_in", "k.rows_failing"
    )


def key_profile(df: DataFrame, table_name: str, columns: list[str]) -> DataFrame:
    """Spelling profile of key columns, one row per column, from one aggregation.

    ``n_null``; ``n_null_text`` (exactly ``null``); ``n_zero`` (reads as zero, outer
    spaces ignored); ``n_non_numeric`` (other non-NULL values that are not numbers);
    ``n_outer_space`` (differs from itself trimmed); ``n_distinct`` (non-NULL values).
    """
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for i, c in enumerate(columns):
        col = F.col(c)
        aggs += [
            F.count_if(col.isNull()).alias(f"null{i}"),
            F.count_if(col == "null").alias(f"ntext{i}"),
            F.count_if(is_zero_text(col)).alias(f"zero{i}"),
            F.count_if(col.isNotNull() & (col != "null") & ~is_decimal_text(col)).alias(f"nonnum{i}"),
            F.count_if(col != F.trim(col)).alias(f"space{i}"),
            F.count_distinct(col).alias(f"dist{i}"),
        ]
    totals = df.agg(*aggs)
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("key_column"),
                    F.col(f"null{i}").alias("n_null"),
                    F.col(f"ntext{i}").alias("n_null_text"),
                    F.col(f"zero{i}").alias("n_zero"),
                    F.col(f"nonnum{i}").alias("n_non_numeric"),
                    F.col(f"space{i}").alias("n_outer_space"),
                    F.col(f"dist{i}").alias("n_distinct"),
                )
                for i, c in enumerate(columns)
            ]
        )
    )
    return totals.select(F.lit(table_name).alias("table_name"), "n_rows", rows.alias("k")).select(
        "table_name", "k.key_column", "n_rows", "k.n_null", "k.n_null_text", "k.n_zero",
        "k.n_non_numeric", "k.n_outer_space", "k.n_distinct",
    )


def key_cells(df: DataFrame, columns: list[str]) -> DataFrame:
    """Every cell of ``columns`` as one ``value`` column (an unpivot, one row per cell)."""
    return df.select(F.explode(F.array(*[F.col(c) for c in columns])).alias("value"))


def key_value_rules(cells: DataFrame) -> DataFrame:
    """Per distinct ``value`` (NULL is one value): its cell count and both rule verdicts.

    Counting is a partial aggregation, so a value filling most cells stays cheap.
    """
    return cells.groupBy("value").agg(F.count(F.lit(1)).alias("n_rows")).select(
        "value",
        "n_rows",
        numeric_key("value").alias("keep_numeric"),
        literal_key("value").alias("keep_literal"),
    )


def duplicate_rows(df: DataFrame, table_name: str) -> DataFrame:
    """Exact repeated rows of ``df`` (NULL equals NULL): one summary row.

    Grouping by every column is a partial aggregation, so many copies of one row are
    combined inside each task before the shuffle.
    """
    copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))
    return copies.agg(
        F.sum("copies").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).alias("n_distinct_rows"),
        F.max("copies").alias("max_copies"),
    ).select(
        F.lit(table_name).alias("table_name"),
        F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
        "n_distinct_rows",
        (F.coalesce("n_rows", F.lit(0)) - F.col("n_distinct_rows")).cast("bigint").alias("n_repeated_rows"),
        F.coalesce("max_copies", F.lit(0)).cast("bigint").alias("max_copies"),
    )


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


__all__ = [
    "LITERAL", "NUMERIC", "clean", "rejected", "quarantine", "row_counts", "key_failures",
    "key_profile", "key_cells", "key_value_rules", "duplicate_rows", "union_all",
]
