"""Keep intermediate tables in the cluster's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from billfold.operators.graph import ensure_checkpoint_dir


def stored(df: DataFrame) -> DataFrame:
    """``df`` written as Parquet to a new folder below the checkpoint folder, and read again.

    It survives lost executors like a checkpoint, takes less room, and has a known size, so
    Spark broadcasts it in a join only if it is small enough.
    """
    spark = df.sparkSession
    path = f"{ensure_checkpoint_dir(spark)}/table-{uuid.uuid4()}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
