"""Key rules and value parsing for all-text export columns.

Exports store every value as text, so a missing key can be spelled several ways:
SQL NULL, the text ``null`` or a zero such as ``0``, ``00``, ``0.0`` or ``-0``.
Two rules decide whether a key is present:

* ``numeric``: the key is not NULL, not exactly ``null``, and after trimming outer
  spaces reads as a decimal number other than zero.  ``007`` passes, ``00``,
  ``0.0``, ``-0``, ``NULL``, the empty string and other text fail.
* ``literal``: the key is not NULL and neither exactly ``0`` nor exactly ``null``.
  Case matters, so ``NULL`` passes; this is the rule for alphanumeric ids.

The rules only test a value; keys are always stored and joined as exact text, so
``007`` and ``7`` remain different ids.  Both rules are plain JVM expressions: the
NULL and text tests are pushed into Parquet scans, the pattern tests stay inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMERIC = "numeric"
LITERAL = "literal"

# A decimal number: optional sign, digits with an optional fraction, or a bare fraction.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
# A decimal number is nonzero when it holds at least one digit from 1 to 9.
NONZERO_DIGIT_PATTERN = r"[1-9]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_decimal_text(c: Column | str) -> Column:
    """True when the value, outer spaces ignored, reads as a decimal number."""
    return F.trim(_col(c)).rlike(DECIMAL_PATTERN)


def is_zero_text(c: Column | str) -> Column:
    """True when the value, outer spaces ignored, reads as the number zero."""
    t = F.trim(_col(c))
    return t.rlike(DECIMAL_PATTERN) & ~t.rlike(NONZERO_DIGIT_PATTERN)


def numeric_key(c: Column | str) -> Column:
    """The ``numeric`` key rule; never NULL (a NULL key gives False)."""
    c = _col(c)
    t = F.trim(c)
    return (
        c.isNotNull()
        & (c != F.lit("null"))
        & t.rlike(DECIMAL_PATTERN)
        & t.rlike(NONZERO_DIGIT_PATTERN)
    )


def literal_key(c: Column | str) -> Column:
    """The ``literal`` key rule; never NULL (a NULL key gives False)."""
    c = _col(c)
    return c.isNotNull() & (c != F.lit("0")) & (c != F.lit("null"))


def key_rule(c: Column | str, rule: str) -> Column:
    """The predicate of ``rule`` (``numeric`` or ``literal``) on column ``c``."""
    if rule == NUMERIC:
        return numeric_key(c)
    if rule == LITERAL:
        return literal_key(c)
    raise ValueError(f"unknown key rule {rule!r}")


def all_keys_pass(keys: list[tuple[str, str]]) -> Column:
    """Conjunction of the rules of ``keys``, a list of (column, rule) pairs."""
    pred = F.lit(True)
    for column, rule in keys:
        pred = pred & key_rule(column, rule)
    return pred


def decimal_cents(c: Column | str) -> Column:
    """Decimal text (such as ``12.34``) as integer cents; NULL when unreadable."""
    amount = _col(c).try_cast("decimal(20,2)")
    return (amount * F.lit(100)).try_cast("bigint")


def integer_value(c: Column | str) -> Column:
    """Integer text as a bigint; NULL when unreadable."""
    return _col(c).try_cast("bigint")


def export_timestamp(c: Column | str) -> Column:
    """``YYYY-MM-DD HH:MM:SS`` text (no time zone) as seconds; NULL when unreadable.

    The text is read as UTC wall-clock time, whatever the session time zone, so the
    difference of two values is their naive difference (no daylight-saving jumps).
    Only complete, well-formed values count.
    """
    c = _col(c)
    well_formed = c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$")
    ts = F.try_to_timestamp(F.concat(c, F.lit(" +0000")), F.lit("yyyy-MM-dd HH:mm:ss Z"))
    return F.when(well_formed, F.unix_seconds(ts))
