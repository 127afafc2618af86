"""Stream sources, sinks and the per-batch change log shared by the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from billfold.sources.csv import text_schema
from billfold.sources.versioned import versions, write_versioned

BATCH_ID = "batch_id"
#: Batches of a change log that gather before they are folded into one.
COMPACT_EVERY = 16

# State for joins and aggregations lives in RocksDB, so a large group spills to disk
# instead of being held in executor memory.
STREAMING_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def read_stream(spark: SparkSession, path: str, columns: list[str], files_per_batch: int | None = None) -> DataFrame:
    """A stream of the Parquet files arriving under ``path`` (text columns)."""
    reader = spark.readStream.schema(text_schema(columns))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


@contextmanager
def state_partitions(spark: SparkSession, n: int | None) -> Iterator[None]:
    """Start a streaming query with ``n`` shuffle (state) partitions.

    A stateful query keeps the partition count it first started with, recorded in its
    checkpoint, so the setting only matters while the query starts; the session's
    own value is restored right after.  ``None`` keeps the session's value.
    """
    if n is None:
        yield
        return
    key = "spark.sql.shuffle.partitions"
    previous = spark.conf.get(key)
    spark.conf.set(key, str(n))
    try:
        yield
    finally:
        spark.conf.set(key, previous)


def start_file_sink(
    df: DataFrame,
    path: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
    partitions: int | None = None,
) -> StreamingQuery:
    """Append ``df`` to Parquet files at ``path`` (exactly once via the sink's log)."""
    writer = df.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "1 minute")
    with state_partitions(df.sparkSession, partitions):
        return writer.start()


def publish_batch(spark: SparkSession, root: str, batch_id: int, df: DataFrame) -> bool:
    """Write ``df`` (with a ``batch_id`` column) as ``ROOT/batch_<id>``; skip a replayed batch."""
    _, written = write_versioned(
        spark, root, "batch", str(batch_id),
        lambda p: df.withColumn(BATCH_ID, F.lit(batch_id).cast("bigint")).write.mode("errorifexists").parquet(p),
        skip_existing=True,
    )
    return written


def _parts(spark: SparkSession, root: str) -> tuple[list[str], list[int]]:
    """Folders that make up a change log, and the numbers of its batches since the last fold."""
    folded = versions(spark, root, "folded")[-1:]
    later = [n for n in versions(spark, root, "batch") if not folded or n > folded[0]]
    root = root.rstrip("/")
    return [f"{root}/folded_{n}" for n in folded] + [f"{root}/batch_{n}" for n in later], later


def read_batches(spark: SparkSession, root: str, schema: str | None = None) -> DataFrame:
    """A change log: its last fold and the batches since (empty with ``schema`` when there are none)."""
    paths, _ = _parts(spark, root)
    if schema is not None and not paths:
        return spark.createDataFrame([], schema)
    return spark.read.parquet(*paths)


def fold_batches(
    spark: SparkSession, root: str, fold: Callable[[DataFrame], DataFrame], every: int = COMPACT_EVERY
) -> bool:
    """Once ``every`` batches have gathered, write what ``fold`` keeps of the log as one folder.

    Readers then open that folder and later batches only, so a log costs as much to read as
    what it says, not as its age.  Folders that a fold covers are never read again; the job's
    owner may remove them.  ``fold`` keeps the log's columns.
    """
    _, later = _parts(spark, root)
    if len(later) < every:
        return False
    log = read_batches(spark, root)
    write_versioned(
        spark, root, "folded", str(later[-1]),
        lambda p: fold(log).select(*log.columns).write.mode("errorifexists").parquet(p), skip_existing=True,
    )
    return True


def start_batch_sink(
    df: DataFrame,
    checkpoint: str,
    handle: Callable[[DataFrame, int], None],
    output_mode: str = "append",
    available_now: bool = True,
    processing_time: str | None = None,
    partitions: int | None = None,
) -> StreamingQuery:
    """Run ``handle(batch_df, batch_id)`` for every micro-batch."""
    writer = df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint).foreachBatch(handle)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "1 minute")
    with state_partitions(df.sparkSession, partitions):
        return writer.start()
