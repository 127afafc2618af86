"""Replace account ids and emails by pseudonyms that only the holder of a secret can reproduce.

A pseudonym is a keyed hash (HMAC-SHA-256) of the exact text, so equal texts get the same one in every table and run
with the same secret, and nobody without the secret can try out likely ids.  Ids that read as numbers become whole
numbers and other ids text, so key rules and merging by email treat a pseudonymised export like the original.
Missing values (NULL, blank, ``null`` in any case, or zero) stay as they are.

The hash is computed in Python tasks, each distinct value of a batch once: as an argument of a built-in function the
secret would stand in query plans and event logs.
"""

from __future__ import annotations

import hashlib
import hmac

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from billfold.functions.keys import is_decimal_text, is_zero_text

#: Bits of a pseudonym: two of n values share one with a chance of about n * n / 2**121.
BITS = 120


def is_missing(c: str) -> Column:
    """Whether a value stands for none."""
    value = F.col(c)
    return value.isNull() | (F.trim(value) == "") | (F.lower(value) == "null") | is_zero_text(value)


def _hashed(secret: bytes, kind: str):
    """A function of a text column that gives whole numbers from 1 on, as text; NULL stays NULL."""
    key = hmac.digest(secret, kind.encode(), hashlib.sha256)

    def name(value: str | None) -> str | None:
        return value and str((int.from_bytes(hmac.digest(key, value.encode(), hashlib.sha256)) >> 256 - BITS) + 1)

    @F.arrow_udf(StringType())
    def hashed(values: pa.Array) -> pa.Array:
        distinct = values.dictionary_encode()
        names = pa.array([name(v) for v in distinct.dictionary.to_pylist()], pa.string())
        return names.take(distinct.indices)

    return hashed


def pseudonymized(table: DataFrame, secret: bytes, ids: list[str], emails: list[str], removed: list[str]) -> DataFrame:
    """``table`` with ids and emails replaced and the ``removed`` columns NULL; absent columns are ignored."""
    if not secret:
        raise ValueError("an empty secret protects nothing")
    id_name, email_name = _hashed(secret, "account id"), _hashed(secret, "email")
    out = []
    for c in table.columns:
        known = F.when(~is_missing(c), F.col(c))
        if c in ids:
            name = id_name(known)
            new = F.coalesce(F.when(is_decimal_text(c), name).otherwise(F.concat(F.lit("id-"), name)), F.col(c))
        elif c in emails:
            new = F.coalesce(F.concat(email_name(known), F.lit("@mail.invalid")), F.col(c))
        else:
            new = F.lit(None).cast("string") if c in removed else F.col(c)
        out.append(new.alias(c))
    return table.select(*out)
