"""Streaming payment jobs: clean, remap to master accounts, keep daily totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.window import Window

from billfold.functions.keys import all_keys_pass, integer_value, key_rule
from billfold.operators.identity import ID, MASTER
from billfold.operators.skew import salted_join
from billfold.plans.tables import PAYMENTS
from billfold.streaming.common import BATCH_ID, publish_batch, read_batches, read_stream, start_batch_sink, start_file_sink


def _failed_columns(keys: list[tuple[str, str]]):
    return F.filter(F.array(*[F.when(~key_rule(c, r), F.lit(c)) for c, r in keys]), lambda x: x.isNotNull())


def clean_payments_stream(
    spark: SparkSession,
    source: str,
    target: str,
    quarantine: str,
    checkpoint_root: str,
    available_now: bool = True,
    files_per_batch: int | None = None,
) -> list[StreamingQuery]:
    """Append cleaned payments to ``target`` and failing rows to ``quarantine``.

    Two file-sink queries read the same source, each with its own checkpoint, so each
    output receives every arriving row exactly once across restarts.  Quarantined
    rows carry ``failed_columns``.
    """
    keep = all_keys_pass(PAYMENTS.keys)
    stream = read_stream(spark, source, PAYMENTS.columns, files_per_batch)
    kept = start_file_sink(stream.where(keep), target, f"{checkpoint_root}/clean", available_now)
    failed = stream.where(~keep).withColumn("failed_columns", _failed_columns(PAYMENTS.keys))
    side = start_file_sink(failed, quarantine, f"{checkpoint_root}/quarantine", available_now)
    return [kept, side]


def remap_payments_stream(
    spark: SparkSession,
    source: str,
    id_map: DataFrame,
    target: str,
    unmatched: str,
    checkpoint_root: str,
    available_now: bool = True,
    files_per_batch: int | None = None,
    hot_ids: DataFrame | None = None,
) -> list[StreamingQuery]:
    """Append cleaned payments with ``NIC`` replaced by the master to ``target``.

    ``id_map`` (``id``, ``master_id``; one row per id and email group) is a static
    table built once from the cleaned accounts; each micro-batch joins against it.
    ``hot_ids`` is an optional static, bounded set of account ids known to own many
    payments (for instance ``hot_keys`` over past payments, column ``NIC``); their rows
    are spread over salt buckets inside every micro-batch.  Cleaned payments whose
    account is unknown go to ``unmatched``.
    """
    stream = read_stream(spark, source, PAYMENTS.columns, files_per_batch).where(all_keys_pass(PAYMENTS.keys))
    lookup = id_map.select(F.col(ID).alias("NIC"), F.col(MASTER).alias("__master"))
    if hot_ids is None:
        joined = stream.join(lookup, "NIC", "inner")
        missing = stream.join(lookup, "NIC", "left_anti")
    else:
        joined = salted_join(stream, lookup, "NIC", "inner", hot=hot_ids)
        missing = salted_join(stream, lookup, "NIC", "left_anti", hot=hot_ids)
    remapped = joined.select(*[F.col("__master").alias(c) if c == "NIC" else F.col(c) for c in PAYMENTS.columns])
    missing = missing.select(*PAYMENTS.columns)
    return [
        start_file_sink(remapped, target, f"{checkpoint_root}/remapped", available_now),
        start_file_sink(missing, unmatched, f"{checkpoint_root}/unmatched", available_now),
    ]


DAILY_SCHEMA = "day string, n_payments bigint, amount_cents bigint, batch_id bigint"


def daily_totals_stream(
    spark: SparkSession,
    source: str,
    changes: str,
    checkpoint: str,
    available_now: bool = True,
    files_per_batch: int | None = None,
    partitions: int | None = None,
) -> StreamingQuery:
    """Keep per-day totals of completed payments, late rows included.

    A streaming aggregation holds one small state row per day (no watermark, so a row
    arriving months late still updates its day).  Each micro-batch publishes the
    days it changed, with their new totals, to the change log ``changes``.
    """
    stream = read_stream(spark, source, PAYMENTS.columns, files_per_batch)
    done = stream.where(all_keys_pass(PAYMENTS.keys) & (F.col("ETAT") == "done"))
    totals = done.groupBy(F.substring("DATE_PAIEMENT", 1, 10).alias("day")).agg(
        F.count(F.lit(1)).alias("n_payments"),
        F.sum(integer_value("AMOUNTINCENTS")).cast("bigint").alias("amount_cents"),
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        publish_batch(spark, changes, batch_id, batch)

    return start_batch_sink(
        totals, checkpoint, handle, output_mode="update", available_now=available_now, partitions=partitions
    )


def current_daily_totals(spark: SparkSession, changes: str) -> DataFrame:
    """The latest totals of every day in the change log."""
    log = read_batches(spark, changes, DAILY_SCHEMA)
    latest = Window.partitionBy("day").orderBy(F.desc(BATCH_ID))
    return (
        log.withColumn("__r", F.row_number().over(latest))
        .where(F.col("__r") == 1)
        .select("day", "n_payments", "amount_cents")
    )
