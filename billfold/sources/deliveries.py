"""Delivered exports as raw lines: parse each table in its own dialect, set bad lines aside.

A delivery brings part files of all eight exports.  Its lines are rows of ``table_name``,
``file_name``, ``line_no`` and ``line``, and possibly ``delivery``, the delivery's number.
One pass parses them all: Spark's CSV parser reads each line with the columns and the
dialect of its table, and the result is one ``record``, a map from column name to value.

* Lines equal to their table's header are dropped, wherever they stand.
* Empty fields become NULL; all other text stays as it is.
* ``fault`` tells why a line is set aside: ``unknown table``, ``malformed`` (more or fewer
  fields than columns, so also an empty line) or ``rejected`` (a key column fails its rule).
  It is NULL for records to keep.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from billfold.functions.keys import key_rule
from billfold.plans.tables import EXPORT_TABLES, SPECS, TableSpec
from billfold.sources.export_lines import FILE, LINE, LINE_NO, HeaderMismatch, read_lines

TABLE = "table_name"
DELIVERY = "delivery"
RECORD = "record"
FAULT = "fault"
UNKNOWN_TABLE, MALFORMED, REJECTED = "unknown table", "malformed", "rejected"

LINES_SCHEMA = "delivery bigint, table_name string, file_name string, line_no bigint, line string"

# Receives the whole line if it has another number of fields than the table has columns.
_BAD_LINE = "__bad_line"


def read_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of the delimited part files under ``FOLDER/<table name>/``."""
    parts = [
        read_lines(spark, f"{folder.rstrip('/')}/{spec.name}").withColumn(TABLE, F.lit(spec.name))
        for spec in EXPORT_TABLES
    ]
    lines = parts[0]
    for part in parts[1:]:
        lines = lines.unionByName(part)
    return lines.select(TABLE, FILE, LINE_NO, LINE)


def header_of(spec: TableSpec) -> str:
    return spec.dialect.sep.join(spec.columns)


def _by_table(value) -> Column:
    """``value(spec)`` for the line's table; NULL for an unknown one."""
    out = F.when(F.lit(False), value(EXPORT_TABLES[0]))
    for spec in EXPORT_TABLES:
        out = out.when(F.col(TABLE) == spec.name, value(spec))
    return out


def check_headers(lines: DataFrame) -> None:
    """Raise ``HeaderMismatch`` if a file's first line isn't the header of its table."""
    expected = _by_table(lambda spec: F.lit(header_of(spec)))
    wrong = lines.where((F.col(LINE_NO) == 1) & (F.col(LINE) != expected)).select(FILE).limit(5).collect()
    if wrong:
        raise HeaderMismatch(f"files with an unexpected header: {sorted(r[FILE] for r in wrong)}")


def _fields(spec: TableSpec) -> Column:
    """The line's fields as a struct of the table's columns."""
    schema = ", ".join(f"`{c}` string" for c in [*spec.columns, _BAD_LINE])
    options = {
        "sep": spec.dialect.sep, "quote": spec.dialect.quote, "escape": spec.dialect.escape,
        "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
        "mode": "PERMISSIVE", "columnNameOfCorruptRecord": _BAD_LINE,
    }
    return F.from_csv(F.col(LINE), schema, options)


def _record(spec: TableSpec) -> Column:
    """The fields as a map; NULL if the line has another number of them."""
    fields = F.col(f"__{spec.name}")
    pairs = [x for c in spec.columns for x in (F.lit(c), F.nullif(fields[c], F.lit("")))]
    return F.when((F.col(LINE) != "") & fields[_BAD_LINE].isNull(), F.create_map(*pairs))


def _keys_pass(spec: TableSpec) -> Column:
    keep = F.lit(True)
    for column, rule in spec.keys:
        keep = keep & key_rule(F.col(RECORD)[column], rule)
    return keep


def parsed(lines: DataFrame) -> DataFrame:
    """All lines but headers, with ``record`` and ``fault`` next to the lines' own columns."""
    own = lines.columns
    body = lines.where(F.coalesce(F.col(LINE) != _by_table(lambda spec: F.lit(header_of(spec))), F.lit(True)))
    split = body.select(*own, *[F.when(F.col(TABLE) == s.name, _fields(s)).alias(f"__{s.name}") for s in EXPORT_TABLES])
    # Filters don't move below explode, so the parser runs once a line whatever is filtered later.
    known = split.select(*own, F.explode(F.array(_by_table(_record))).alias(RECORD))
    fault = (
        F.when(~F.coalesce(F.col(TABLE).isin(*SPECS), F.lit(False)), UNKNOWN_TABLE)
        .when(F.col(RECORD).isNull(), MALFORMED)
        .when(~_by_table(_keys_pass), REJECTED)
    )
    return known.withColumn(FAULT, fault)


def record_key() -> Column:
    """The exact text of a record's primary key."""
    return _by_table(lambda spec: F.col(RECORD)[spec.record_key])


def newest(records: DataFrame, *keys: str) -> DataFrame:
    """Of the rows with equal ``keys``, the one of the highest delivery, then file name, then line."""
    place = F.struct(DELIVERY, FILE, LINE_NO)
    others = [c for c in records.columns if c not in keys]
    best = records.groupBy(*keys).agg(F.max_by(F.struct(*others), place).alias("__best"))
    return best.select(*keys, "__best.*").select(*records.columns)


def history(records: DataFrame) -> DataFrame:
    """Every version of every record: when it was valid, and what changed.

    ``records`` has ``table_name``, ``record_key``, the place of each record's line and the
    ``record``.  The newest line of a delivery counts.  A version begins where a value
    differs from the record's previous delivery; repeated deliveries change nothing.
    Each record's few deliveries are ordered by themselves.
    """
    keys = [TABLE, "record_key"]
    by_delivery = Window.partitionBy(*keys).orderBy(DELIVERY)
    before = F.lag(RECORD).over(by_delivery)
    stated = newest(records, *keys, DELIVERY).withColumn("__before", before)
    names = F.array_sort(F.map_keys(RECORD))
    changed = F.filter(names, lambda c: ~F.col(RECORD)[c].eqNullSafe(F.col("__before")[c]))
    first = F.col("__before").isNull()
    versions = stated.withColumn("changed", F.when(first, F.array().cast("array<string>")).otherwise(changed))
    versions = versions.where(first | (F.size("changed") > 0))
    return versions.select(
        *keys, F.col(DELIVERY).alias("valid_from"), F.lead(DELIVERY).over(by_delivery).alias("valid_to"), "changed", RECORD
    )


def as_table(records: DataFrame, spec: TableSpec) -> DataFrame:
    """The records of one table as rows of its columns."""
    return records.where(F.col(TABLE) == spec.name).select(*[F.col(RECORD)[c].alias(c) for c in spec.columns])
