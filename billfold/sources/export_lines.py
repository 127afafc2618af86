"""Raw export lines: part files seen as (file_name, line_no, line) rows.

An export arrives as a folder of CSV part files, each starting with the header; some
hold only the header, some repeat it mid-file, some lines are empty or of the wrong
width.  These functions work on the line table, so they run the same on lines read
from files (``read_lines``) or on a stored line table.

The header is line 1 of the first file in ascending binary order of file name.  It is
computed once as a scalar subquery, which Spark evaluates before the main plan and
embeds as a literal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from billfold.plans.tables import ACCOUNT_COLUMNS

FILE = "file_name"
LINE_NO = "line_no"
LINE = "line"

# A separator comma is one followed by an even number of quote characters.
_SEPARATOR = r",(?=(?:[^|]*\|[^|]*\|)*[^|]*$)"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the text files under ``path`` with their file and 1-based line number.

    Each file split is read by one task in line order.  Lines are numbered per split
    and shifted by the line counts of the same file's earlier splits (a small
    per-split table), so numbering needs no single-task window over a file.
    """
    raw = spark.read.text(path).select(
        F.col("_metadata.file_path").alias(FILE),
        F.col("_metadata.file_block_start").alias("__block"),
        F.monotonically_increasing_id().alias("__rid"),
        F.col("value").alias(LINE),
    )
    splits = raw.groupBy(FILE, "__block").agg(
        F.min("__rid").alias("__first"), F.count(F.lit(1)).alias("__n")
    )
    earlier = Window.partitionBy(FILE).orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("__start", F.coalesce(F.sum("__n").over(earlier), F.lit(0)))
    return raw.join(splits, [FILE, "__block"]).select(
        FILE,
        (F.col("__rid") - F.col("__first") + F.col("__start") + 1).alias(LINE_NO),
        LINE,
    )


def header_line(lines: DataFrame) -> Column:
    """The header text, as a scalar subquery over ``lines``."""
    first = lines.where(F.col(LINE_NO) == 1).agg(F.min_by(LINE, F.col(FILE)).alias("h"))
    return first.select("h").scalar()


def drop_headers(lines: DataFrame) -> DataFrame:
    """Lines that differ from the header, wherever the header stands."""
    return lines.where(F.col(LINE) != header_line(lines))


def _unquote(x: Column) -> Column:
    quoted = x.startswith("|") & x.endswith("|") & (F.length(x) >= 2)
    value = F.when(quoted, x.substr(F.lit(2), F.length(x) - 2)).otherwise(x)
    return F.when(x == "", F.lit(None)).otherwise(value)


def split_fields(line: Column | str) -> Column:
    """Fields of a comma-separated line with ``|`` quotes; quotes are removed.

    An empty line has one field; an empty field is NULL, other text is unchanged.
    """
    line = F.col(line) if isinstance(line, str) else line
    return F.transform(F.split(line, _SEPARATOR, -1), _unquote)


def field_count(line: Column | str) -> Column:
    line = F.col(line) if isinstance(line, str) else line
    return F.size(F.split(line, _SEPARATOR, -1))


def positional_accounts(lines: DataFrame, columns: list[str] = ACCOUNT_COLUMNS) -> DataFrame:
    """Bind each non-header line's fields by position to ``columns``.

    ``malformed`` is true when the line has another number of fields; the columns of
    such a line hold whatever fields exist at those positions.
    """
    fields = split_fields(LINE)
    body = drop_headers(lines).select(FILE, LINE_NO, fields.alias("__f"))
    return body.select(
        FILE,
        LINE_NO,
        *[F.get("__f", i).alias(c) for i, c in enumerate(columns)],
        (F.size("__f") != len(columns)).alias("malformed"),
    )


def malformed_lines(lines: DataFrame, width: int = len(ACCOUNT_COLUMNS)) -> DataFrame:
    """Non-header lines whose field count is not ``width``, with that count."""
    counted = drop_headers(lines).select(FILE, LINE_NO, field_count(LINE).alias("n_fields"), LINE)
    return counted.where(F.col("n_fields") != width)


def part_inventory(lines: DataFrame) -> DataFrame:
    """Per file: line count, whether line 1 is the header, header and empty lines."""
    header = header_line(lines)
    is_header = F.col(LINE) == header
    per_file = lines.groupBy(FILE).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.coalesce(F.bool_or((F.col(LINE_NO) == 1) & is_header), F.lit(False)).alias("header_first"),
        F.count_if(is_header).alias("n_header_lines"),
        F.count_if(F.length(LINE) == 0).alias("n_empty_lines"),
    )
    return per_file.withColumn(
        "n_data_lines", F.col("n_lines") - F.col("n_header_lines") - F.col("n_empty_lines")
    )


class HeaderMismatch(ValueError):
    """Part files of one export start with different headers."""


def check_same_headers(lines: DataFrame) -> None:
    """Raise ``HeaderMismatch`` when the files' first lines differ (one small job)."""
    firsts = lines.where(F.col(LINE_NO) == 1).agg(F.count_distinct(LINE).alias("n")).first()
    if firsts is not None and firsts["n"] > 1:
        raise HeaderMismatch("part files start with different header lines")


def compacted(lines: DataFrame) -> DataFrame:
    """The lines of one merged file: the first file whole, later files without line 1.

    Files are taken in ascending name order.  A per-file table (one row per file)
    gives each file's offset in the merged file; every line's position is its
    file's offset plus its own line number, so no task ever orders all lines.
    """
    per_file = lines.groupBy(FILE).agg(F.count(F.lit(1)).alias("__n"), F.count_if(F.col(LINE_NO) == 1).alias("__h"))
    order = Window.orderBy(FILE)
    per_file = (
        per_file.withColumn("__first", F.row_number().over(order) == 1)
        .withColumn("__skip", F.when(F.col("__first"), F.lit(0)).otherwise(F.col("__h")))
        .withColumn("__kept", F.col("__n") - F.col("__skip"))
        .withColumn(
            "__offset",
            F.coalesce(F.sum("__kept").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
        )
        .select(FILE, "__skip", "__offset")
    )
    kept = lines.join(per_file, FILE).where((F.col("__skip") == 0) | (F.col(LINE_NO) != 1))
    return kept.select((F.col("__offset") + F.col(LINE_NO) - F.col("__skip")).alias(LINE_NO), LINE)


def write_compacted(lines: DataFrame, path: str) -> None:
    """Write the merged file as exactly one text file at ``path`` (a new folder).

    Headers are checked first; nothing is written when they differ.  One output file
    takes a single writer, which sorts the lines as it receives them, spilling to disk.
    """
    check_same_headers(lines)
    merged = compacted(lines).repartition(1).sortWithinPartitions(LINE_NO).select(LINE)
    merged.write.mode("errorifexists").text(path)
