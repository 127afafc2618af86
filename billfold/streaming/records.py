"""Keep the current version of every billing record as exports are delivered again.

Deliveries bring lines of all eight exports (see ``billfold.sources.deliveries``); a later
delivery may correct a record under the same key.  The stored table under ``ROOT/records`` is
a log: each micro-batch adds its newest versions as one folder, and once several have gathered
they are folded into one that holds each record once, sorted by table and key.  So a
delivery costs in proportion to its own lines, and the whole table is rewritten only now and then.

A record's version is the one of the highest delivery, file name and line number.  That is a
maximum, so the result depends neither on batches nor on their order, and repeats change nothing.
Malformed and rejected lines go to ``ROOT/set_aside``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from billfold.sources import deliveries
from billfold.sources.deliveries import DELIVERY, FAULT, RECORD, TABLE
from billfold.sources.export_lines import FILE, LINE, LINE_NO
from billfold.streaming.common import COMPACT_EVERY, fold_batches, publish_batch, read_batches, start_batch_sink

KEY = "record_key"
RECORDS_SCHEMA = (
    "table_name string, record_key string, delivery bigint, file_name string, line_no bigint, "
    "record map<string,string>, batch_id bigint"
)


def _newest(records: DataFrame) -> DataFrame:
    return deliveries.newest(records, TABLE, KEY)


def merge_batch(spark: SparkSession, root: str, lines: DataFrame, batch_id: int, fold_every: int = COMPACT_EVERY) -> None:
    """Merge one batch of delivered lines into the table under ``root``; a replayed batch changes nothing."""
    parsed = deliveries.parsed(lines).persist()
    try:
        kept = parsed.where(F.col(FAULT).isNull()).withColumn(KEY, deliveries.record_key())
        publish_batch(spark, f"{root}/records", batch_id, _newest(kept.select(TABLE, KEY, DELIVERY, FILE, LINE_NO, RECORD)))
        faulty = parsed.where(F.col(FAULT).isNotNull())
        publish_batch(spark, f"{root}/set_aside", batch_id, faulty.select(DELIVERY, TABLE, FILE, LINE_NO, FAULT, LINE))
    finally:
        parsed.unpersist()
    fold_batches(spark, f"{root}/records", lambda log: _newest(log).sortWithinPartitions(TABLE, KEY), fold_every)


def merge_deliveries_stream(
    spark: SparkSession,
    source: str,
    root: str,
    checkpoint: str,
    available_now: bool = True,
    files_per_batch: int | None = None,
    fold_every: int = COMPACT_EVERY,
) -> StreamingQuery:
    """Merge the Parquet files of delivered lines arriving under ``source`` into ``root``."""
    reader = spark.readStream.schema(deliveries.LINES_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)

    def handle(batch: DataFrame, batch_id: int) -> None:
        merge_batch(spark, root, batch, batch_id, fold_every)

    return start_batch_sink(reader.parquet(source), checkpoint, handle, available_now=available_now)


def current_records(spark: SparkSession, root: str) -> DataFrame:
    """The current version of every record: its table, key, delivery and values."""
    return _newest(read_batches(spark, f"{root}/records", RECORDS_SCHEMA)).select(TABLE, KEY, DELIVERY, RECORD)


def lines_set_aside(spark: SparkSession, root: str) -> DataFrame:
    """Lines left out of the records, with the reason in ``fault``; repeated deliveries count once."""
    return read_batches(spark, f"{root}/set_aside").drop("batch_id").distinct()
