"""Compare a Spark DataFrame with a DuckDB query as multisets of rows."""

from __future__ import annotations

import collections
import decimal
import os

import duckdb


def _norm(v):
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def duckdb_rows(sql: str, root: str, tables: list[str]) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in tables:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    return names, [tuple(_norm(x) for x in r) for r in rel.fetchall()]


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(_norm(x) for x in r) for r in df.collect()]


def assert_same_rows(df, sql: str, root: str, tables: list[str]) -> None:
    s_names, s_rows = spark_rows(df)
    d_names, d_rows = duckdb_rows(sql, root, tables)
    assert [n.lower() for n in s_names] == [n.lower() for n in d_names], (s_names, d_names)
    s_count, d_count = collections.Counter(s_rows), collections.Counter(d_rows)
    if s_count != d_count:
        only_s = list((s_count - d_count).items())[:5]
        only_d = list((d_count - s_count).items())[:5]
        raise AssertionError(
            f"{len(s_rows)} spark rows vs {len(d_rows)} duckdb rows; "
            f"only in spark: {only_s}; only in duckdb: {only_d}"
        )
