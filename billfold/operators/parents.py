"""Referential checks between line items and their parent rows.

A line item whose parent order, invoice or refund is missing cannot be billed.
``with_parent`` keeps lines whose parent key exists (a semi join, so a repeated
parent never repeats a line); ``orphans`` lists the rest (an anti join).  One bulk order or
invoice can hold a large share of lines, so lines are joined by ``salted_join``.

Most lines have a parent.  ``with_parent`` therefore first finds the keys that have none, from
the keys alone.  While these are few, every task gets them and the lines stay where they are.
Who needs both the lines with a parent and those without finds these keys once, by ``missing_keys``.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billfold.llm.storage import stored
from billfold.operators.skew import salted_join

#: Most keys without a parent that are sent to every task.
FEW_KEYS = 2_000_000

_MISSING = "__missing"


def _parent_keys(parent: DataFrame, parent_key: str, as_name: str) -> DataFrame:
    return parent.select(F.col(parent_key).alias(as_name)).where(F.col(as_name).isNotNull()).distinct()


class MissingKeys(NamedTuple):
    """Distinct keys of lines that equal no parent's key, and whether every task can get them all."""

    keys: DataFrame
    few: bool


def missing_keys(lines: DataFrame, parent: DataFrame, line_fk: str, parent_key: str) -> MissingKeys:
    """The ``line_fk`` values of ``lines`` without a parent, stored for the joins that need them."""
    named = lines.where(F.col(line_fk).isNotNull()).select(line_fk).distinct()
    keys = stored(named.join(_parent_keys(parent, parent_key, line_fk), line_fk, "left_anti"))
    return MissingKeys(keys, keys.count() <= FEW_KEYS)


def with_parent(
    lines: DataFrame, parent: DataFrame, line_fk: str, parent_key: str, missing: MissingKeys | None = None
) -> DataFrame:
    """Lines whose ``line_fk`` equals (exact text) some parent's ``parent_key``.

    ``missing`` is what ``missing_keys`` gives for the same arguments, found here if absent.
    """
    missing = missing or missing_keys(lines, parent, line_fk, parent_key)
    if missing.few:
        named = lines.where(F.col(line_fk).isNotNull())
        return named.join(F.broadcast(missing.keys), line_fk, "left_anti").select(*lines.columns)
    return salted_join(lines, _parent_keys(parent, parent_key, line_fk), line_fk, "left_semi").select(*lines.columns)


def without_parent(
    lines: DataFrame, parent: DataFrame, line_fk: str, parent_key: str, missing: MissingKeys | None = None
) -> DataFrame:
    """Lines whose ``line_fk`` is NULL or equals no parent's ``parent_key``.

    With few ``missing`` keys, as ``missing_keys`` gives them for the same arguments, the lines stay where they are.
    """
    if missing and missing.few:
        flagged = lines.join(F.broadcast(missing.keys.withColumn(_MISSING, F.lit(True))), line_fk, "left")
        return flagged.where(F.col(line_fk).isNull() | F.col(_MISSING)).select(*lines.columns)
    return salted_join(lines, _parent_keys(parent, parent_key, line_fk), line_fk, "left_anti").select(*lines.columns)


def orphans(lines: DataFrame, parent: DataFrame, table_name: str, line_key: str, line_fk: str, parent_key: str) -> DataFrame:
    """Orphan lines as ``table_name``, ``line_key``, ``parent_key`` rows."""
    return without_parent(lines, parent, line_fk, parent_key).select(
        F.lit(table_name).alias("table_name"),
        F.col(line_key).alias("line_key"),
        F.col(line_fk).alias("parent_key"),
    )
