"""Jobs over delivered exports, stored as lines of all eight tables (``delivered_export_lines``)."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billfold.operators.graph import ensure_checkpoint_dir
from billfold.plans.jobs import run_all
from billfold.plans.tables import EXPORT_TABLES
from billfold.plans.written import output_root
from billfold.sources import deliveries
from billfold.sources.catalog import table_path
from billfold.sources.csv import write_csv
from billfold.sources.deliveries import DELIVERY, FAULT, RECORD, TABLE
from billfold.sources.export_lines import FILE, LINE, LINE_NO
from billfold.sources.versioned import new_run_id, path_exists, versioned_path, write_versioned
from billfold.streaming import records


def delivered_lines(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(table_path(root, "delivered_export_lines"))


def clean_delivery(spark: SparkSession, lines: DataFrame, output: str, run_id: str | None = None) -> DataFrame:
    """Clean delivered lines of all eight tables, each in its own dialect.

    Every file's header is checked first; if one differs, nothing is written.  Each cleaned
    table becomes one CSV file in ``OUTPUT/NAME_RUN``, and malformed lines go to
    ``OUTPUT/malformed_lines_RUN`` with their file and line number.  The lines are parsed once,
    into ``OUTPUT/records_RUN``, whose rows (``table_name``, ``file_name``, ``line_no``,
    ``record``) are returned.
    """
    run_id = run_id or new_run_id()
    names = [s.name for s in EXPORT_TABLES] + ["records", "malformed_lines"]
    existing = [n for n in names if path_exists(spark, versioned_path(output, n, run_id))]
    if existing:
        raise FileExistsError(f"outputs of run {run_id} already exist: {existing}")
    deliveries.check_headers(lines)

    parsed = deliveries.parsed(lines)
    path, _ = write_versioned(spark, output, "records", run_id, lambda p: parsed.write.partitionBy(TABLE).parquet(p))
    stored = spark.read.schema(parsed.schema).parquet(path)
    kept = stored.where(F.col(FAULT).isNull())

    def table_task(spec):
        rows = deliveries.as_table(kept, spec)
        return lambda: write_versioned(spark, output, spec.name, run_id, lambda p: write_csv(rows, p, single_file=True))

    malformed = stored.where(F.col(FAULT) == deliveries.MALFORMED).select(TABLE, FILE, LINE_NO, LINE)
    run_all([
        *[table_task(s) for s in EXPORT_TABLES],
        lambda: write_versioned(spark, output, "malformed_lines", run_id, lambda p: write_csv(malformed, p)),
    ])
    return kept.select(TABLE, FILE, LINE_NO, RECORD)


def clean_delivered_export(spark: SparkSession, root: str) -> DataFrame:
    """Every kept line of every delivery as a record; also writes the cleaned tables."""
    return clean_delivery(spark, delivered_lines(spark, root), f"{output_root(spark)}/delivery-{uuid.uuid4()}")


def merge_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Read the delivered lines as a stream, merge them into a new table of current records, and return it."""
    folder = f"{output_root(spark)}/current-{uuid.uuid4()}"
    progress = f"{ensure_checkpoint_dir(spark)}/progress-{uuid.uuid4()}"
    # A stream reads a folder or a pattern; this pattern matches the table also where it is a single file.
    source = table_path(root, "[d]elivered_export_lines")
    records.merge_deliveries_stream(spark, source, folder, progress).awaitTermination()
    return records.current_records(spark, folder)


def record_history(spark: SparkSession, root: str) -> DataFrame:
    """What every record said at any delivery, and which values each correction changed."""
    parsed = deliveries.parsed(delivered_lines(spark, root)).where(F.col(FAULT).isNull())
    keyed = parsed.select(TABLE, deliveries.record_key().alias("record_key"), DELIVERY, FILE, LINE_NO, RECORD)
    return deliveries.history(keyed)
