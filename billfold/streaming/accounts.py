"""Account batches arriving over time: one account per email, and the identity map.

Both jobs rely on the master election being a minimum over a total order (see
``billfold.operators.identity``): the master of a group after any sequence of
batches is the minimum over every id seen, so results never depend on how rows were
split into batches or in which order the batches came.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.window import Window

from billfold.functions.keys import all_keys_pass
from billfold.operators.identity import EMAIL, ID, MASTER, election_order, exact_email_key
from billfold.operators.skew import salted_join
from billfold.plans.tables import ACCOUNTS
from billfold.sources.versioned import versioned_path
from billfold.streaming.common import BATCH_ID, publish_batch, read_batches, read_stream, start_batch_sink


# ------------------------------------------------------------------ one account per email

# Group key column of the change log (distinct from the EMAIL account column).
GROUP = "group_key"


def upsert_accounts_stream(
    spark: SparkSession,
    source: str,
    changes: str,
    checkpoint: str,
    available_now: bool = True,
    files_per_batch: int | None = 1,
    partitions: int | None = None,
) -> StreamingQuery:
    """Maintain one whole account row per email group as batches arrive.

    A streaming aggregation keeps, per group, the minimum of (election order, row):
    the master's row.  Every micro-batch publishes the groups it inserted or
    replaced to the change log ``changes``; ``current_unique_accounts`` reads the
    latest row of each group.  The aggregation state and the batch log live in the
    checkpoint, so a restart re-applies no batch.
    """
    columns = ACCOUNTS.columns
    stream = read_stream(spark, source, columns, files_per_batch).where(all_keys_pass(ACCOUNTS.keys))
    best = stream.groupBy(exact_email_key().alias(GROUP)).agg(
        F.min(F.struct(election_order("NIC").alias("__o"), F.struct(*columns).alias("__r"))).alias("__b")
    )
    rows = best.select(GROUP, *[F.col(f"__b.__r.{c}").alias(c) for c in columns])

    def handle(batch: DataFrame, batch_id: int) -> None:
        publish_batch(spark, changes, batch_id, batch)

    return start_batch_sink(
        rows, checkpoint, handle, output_mode="update", available_now=available_now, partitions=partitions
    )


def current_unique_accounts(spark: SparkSession, changes: str) -> DataFrame:
    """The latest row of every email group in the change log (22 account columns)."""
    log = read_batches(spark, changes)
    latest = Window.partitionBy(GROUP).orderBy(F.desc(BATCH_ID))
    return log.withColumn("__r", F.row_number().over(latest)).where(F.col("__r") == 1).select(*ACCOUNTS.columns)


# ------------------------------------------------------------------ identity map

PAIRS_SCHEMA = "email string, id string, batch_id bigint"
MASTERS_SCHEMA = "email string, master_id string, batch_id bigint"
CHANGES_SCHEMA = "id string, email string, old_master_id string, new_master_id string, batch_id bigint"


def _current_masters(masters_log: DataFrame) -> DataFrame:
    return masters_log.groupBy(EMAIL).agg(F.min(election_order(MASTER)).alias("__m")).select(
        EMAIL, F.col("__m.id").alias(MASTER)
    )


def apply_account_batch(spark: SparkSession, root: str, batch: DataFrame, batch_id: int) -> None:
    """Fold one batch of account rows into the stored map under ``root``.

    ``ROOT/pairs`` logs new (email group, id) pairs, ``ROOT/masters`` logs each group
    whose master improved, and ``ROOT/changes`` logs every previously known id whose
    master changed, with the old and new master.  Only log entries of earlier batches
    are read, so replaying a batch computes exactly the same entries.
    """
    pairs_log = read_batches(spark, f"{root}/pairs", PAIRS_SCHEMA).where(F.col(BATCH_ID) < batch_id)
    accounts = batch.where(all_keys_pass(ACCOUNTS.keys)).persist()
    # Only the groups this batch touches matter; the log is narrowed to them before anything
    # is shuffled, and read once.  One shared email can hold many ids, so they are kept on disk.
    touched = accounts.select(exact_email_key().alias(EMAIL)).distinct()
    known_pairs = pairs_log.join(touched, EMAIL, "left_semi").select(EMAIL, ID).persist(StorageLevel.DISK_ONLY)
    try:
        seen = accounts.select(exact_email_key().alias(EMAIL), F.col("NIC").alias(ID)).distinct()
        new_pairs = seen.join(known_pairs, [EMAIL, ID], "left_anti")

        # A group's master is the first of its ids, so the known pairs also tell the master before.
        batch_best = accounts.groupBy(exact_email_key().alias(EMAIL)).agg(F.min(election_order("NIC")).alias("__new"))
        before = known_pairs.groupBy(EMAIL).agg(F.min(election_order(ID)).alias("__old"))
        compared = batch_best.join(before, EMAIL, "left")
        improved = compared.where(F.col("__old").isNull() | (F.col("__new") < F.col("__old")))

        publish_batch(spark, f"{root}/pairs", batch_id, new_pairs)
        publish_batch(spark, f"{root}/masters", batch_id, improved.select(EMAIL, F.col("__new.id").alias(MASTER)))

        new_masters = spark.read.parquet(versioned_path(f"{root}/masters", "batch", str(batch_id)))
        moved_groups = new_masters.join(before, EMAIL).select(
            EMAIL, F.col("__old.id").alias("old_master_id"), F.col(MASTER).alias("new_master_id")
        )
        moved = salted_join(known_pairs, moved_groups, EMAIL).select(ID, EMAIL, "old_master_id", "new_master_id")
        publish_batch(spark, f"{root}/changes", batch_id, moved)
    finally:
        known_pairs.unpersist()
        accounts.unpersist()


def identity_map_stream(
    spark: SparkSession,
    source: str,
    root: str,
    checkpoint: str,
    available_now: bool = True,
    files_per_batch: int | None = 1,
) -> StreamingQuery:
    """Keep the id-to-master map under ``root`` current as account batches arrive."""
    stream = read_stream(spark, source, ACCOUNTS.columns, files_per_batch)

    def handle(batch: DataFrame, batch_id: int) -> None:
        apply_account_batch(spark, root, batch, batch_id)

    return start_batch_sink(stream.select("NIC", "EMAIL"), checkpoint, handle, available_now=available_now)


def current_identity_map(spark: SparkSession, root: str) -> DataFrame:
    """``id``, ``email``, ``master_id`` for every pair seen so far."""
    pairs = read_batches(spark, f"{root}/pairs", PAIRS_SCHEMA).select(EMAIL, ID)
    masters = _current_masters(read_batches(spark, f"{root}/masters", MASTERS_SCHEMA))
    return salted_join(pairs, masters, EMAIL).select(ID, EMAIL, MASTER)


def master_changes(spark: SparkSession, root: str) -> DataFrame:
    """Every logged change of master: id, email, old and new master, batch id."""
    return read_batches(spark, f"{root}/changes", CHANGES_SCHEMA)
