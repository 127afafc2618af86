"""Load export tables stored as Parquet under one root folder (``ROOT/NAME.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from billfold.plans.tables import SPECS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, check_columns: bool = False) -> DataFrame:
    """Read table ``name`` from ``root``.

    With ``check_columns`` the table must hold every column of its specification
    (extra columns are allowed); a missing column raises ``ValueError`` before any
    work is scheduled.
    """
    df = spark.read.parquet(table_path(root, name))
    if check_columns and name in SPECS:
        missing = [c for c in SPECS[name].columns if c not in df.columns]
        if missing:
            raise ValueError(f"table {name} lacks columns {missing}")
    return df


def read_tables(spark: SparkSession, root: str, names: list[str], check_columns: bool = False) -> dict[str, DataFrame]:
    return {n: read_table(spark, root, n, check_columns) for n in names}
