"""Release streamed order lines once their parent order has arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from billfold.functions.keys import all_keys_pass
from billfold.operators import parents
from billfold.plans.tables import ORDER_LINES, PURCHASE_ORDERS
from billfold.sources.versioned import versioned_path, versions, write_versioned
from billfold.streaming.common import fold_batches, publish_batch, read_batches, read_stream, start_batch_sink

_ORDER = "order_key"


def parent_check_stream(
    spark: SparkSession,
    lines_source: str,
    orders_source: str,
    target: str,
    checkpoint: str,
    available_now: bool = True,
    files_per_batch: int | None = None,
    partitions: int | None = None,
) -> StreamingQuery:
    """Append to ``target`` every cleaned line whose cleaned parent order has arrived.

    Each micro-batch joins the lines that have arrived or still wait with the keys of all orders so
    far.  Lines with an order are released, once per occurrence, as the folder ``batch_id=N`` of
    ``target``; the others wait for the next batch.  Released lines no longer wait, so a repeated
    order releases nothing again.

    Waiting lines and order keys are Parquet tables under ``target/_state``, which readers of
    ``target`` skip.  They take disk, not memory, and restarts resume from them.  Earlier batches of
    arrived and waiting lines are never read again; the job's owner may remove them.
    ``partitions`` sets the shuffle partitions for reading the streams.
    """
    fk = ORDER_LINES.parent[0]
    lines = read_stream(spark, lines_source, ORDER_LINES.columns, files_per_batch).where(all_keys_pass(ORDER_LINES.keys))
    orders = (
        read_stream(spark, orders_source, PURCHASE_ORDERS.columns, files_per_batch)
        .where(all_keys_pass(PURCHASE_ORDERS.keys))
        .select(F.col("CLECOMMANDE").alias(_ORDER))
    )
    state = f"{target.rstrip('/')}/_state"

    def release(batch: DataFrame, batch_id: int) -> None:
        # Each use of ``batch`` reads the source again, so it is stored once and read from there.
        publish_batch(spark, f"{state}/arrived", batch_id, batch)
        new = versioned_path(f"{state}/arrived", "batch", str(batch_id))
        new_orders = spark.read.schema(batch.schema).parquet(new).where(F.col(_ORDER).isNotNull())
        publish_batch(spark, f"{state}/orders", batch_id, new_orders.select(_ORDER).distinct())
        known = read_batches(spark, f"{state}/orders")
        waiting = [versioned_path(f"{state}/waiting", "batch", str(n)) for n in versions(spark, f"{state}/waiting", "batch") if n == batch_id - 1]
        rows = spark.read.schema(batch.schema).parquet(new, *waiting)
        arrived = rows.where(F.col(_ORDER).isNull()).select(*ORDER_LINES.columns)
        missing = parents.missing_keys(arrived, known, fk, _ORDER)
        publish_batch(spark, f"{state}/waiting", batch_id, parents.without_parent(arrived, known, fk, _ORDER, missing))
        # Named like a partition, so that ``target`` reads as one table.
        write_versioned(
            spark, target, "batch", f"id={batch_id}",
            lambda p: parents.with_parent(arrived, known, fk, _ORDER, missing).write.mode("errorifexists").parquet(p), skip_existing=True,
        )
        fold_batches(spark, f"{state}/orders", lambda log: log.dropDuplicates([_ORDER]))

    both = lines.unionByName(orders, allowMissingColumns=True)
    return start_batch_sink(both, checkpoint, release, available_now=available_now, partitions=partitions)


def waiting_lines(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Cleaned lines received so far whose parent order has not arrived."""
    fk = ORDER_LINES.parent[0]
    cleaned_lines = lines.where(all_keys_pass(ORDER_LINES.keys))
    keys = orders.where(all_keys_pass(PURCHASE_ORDERS.keys)).select(F.col("CLECOMMANDE").alias(fk)).distinct()
    return cleaned_lines.join(keys, fk, "left_anti").select(*ORDER_LINES.columns)
