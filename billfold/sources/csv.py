"""Delimited text exports: dialects, readers and writers.

Exports come in two dialects, both with a header line and ``|`` as the quote
character: semicolon-separated and comma-separated.  Outputs use plain CSV (comma,
``"`` quotes).  Every column is read as text; nothing is inferred.

Spark's CSV options need care to keep values intact:

* the writer trims outer spaces unless told not to, so both trim options are off;
* the quote character doubles as the escape character, so a value holding the
  quote character survives;
* an empty field reads as NULL.  ``lossless=True`` writes NULL as ``\\N`` and the
  empty string as two quote characters, and reads them back as NULL and ``''``.
  Backslashes and line breaks inside values are escaped with a backslash, so files
  stay splittable and the text ``\\N`` is not taken for NULL.
"""

from __future__ import annotations

import csv
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

NULL_MARKER = "\\N"
#: Bytes that a task copies when part files are joined.
PIECE_BYTES = 128 << 20


@dataclass(frozen=True)
class Dialect:
    sep: str
    quote: str

    @property
    def escape(self) -> str:
        return self.quote


SEMICOLON_PIPE = Dialect(";", "|")
COMMA_PIPE = Dialect(",", "|")
COMMA_QUOTE = Dialect(",", '"')


def text_schema(columns: list[str]) -> StructType:
    """A schema of nullable string columns."""
    return StructType([StructField(c, StringType(), True) for c in columns])


def escaped(c: str) -> Column:
    """A value with backslashes and line breaks written as backslash sequences."""
    out = F.col(c)
    for char, code in (("\\", "\\\\"), ("\n", "\\n"), ("\r", "\\r")):
        out = F.replace(out, F.lit(char), F.lit(code))
    return out.alias(c)


def unescaped(c: str) -> Column:
    """The value that ``escaped`` was given."""
    parts = F.transform(
        F.split(c, r"\\\\"),
        lambda x: F.replace(F.replace(x, F.lit("\\n"), F.lit("\n")), F.lit("\\r"), F.lit("\r")),
    )
    return F.when(F.contains(c, F.lit("\\")), F.array_join(parts, "\\")).otherwise(F.col(c)).alias(c)


def csv_reader(spark: SparkSession, dialect: Dialect, lossless: bool = False) -> DataFrameReader:
    reader = (
        spark.read.option("header", True)
        .option("sep", dialect.sep)
        .option("quote", dialect.quote)
        .option("escape", dialect.escape)
        .option("inferSchema", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "PERMISSIVE")
    )
    if lossless:
        reader = reader.option("nullValue", NULL_MARKER).option("emptyValue", "")
    return reader


def read_csv(
    spark: SparkSession,
    path: str,
    dialect: Dialect,
    columns: list[str] | None = None,
    lossless: bool = False,
    drop_headers: bool = True,
) -> DataFrame:
    """Read delimited files with a header into string columns.

    Without ``columns`` the names come from the header.  With ``columns`` the header
    of every file is checked against them by position (``enforceSchema=False``), so a
    file whose columns are missing or out of order fails the read instead of
    silently shifting values.  Header lines repeated inside files are dropped unless
    ``drop_headers`` is false.
    """
    reader = csv_reader(spark, dialect, lossless)
    if columns is not None:
        reader = reader.schema(text_schema(columns)).option("enforceSchema", False)
    table = reader.csv(path)
    if lossless:
        table = table.select(*[unescaped(c) for c in table.columns])
    return drop_header_rows(table) if drop_headers else table


def read_rows(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """The rows of an output written by ``write_csv``, also where values hold line breaks."""
    reader = csv_reader(spark, COMMA_QUOTE).option("multiLine", True)
    return (reader if columns is None else reader.schema(text_schema(columns))).csv(path)


def first_lines(spark: SparkSession, folder: str) -> dict[str, str]:
    """The first line of every data file in ``folder``, by path; '' for an empty file.

    Only the beginning of each file is opened, so this costs no pass over the data.
    """
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    root = jvm.org.apache.hadoop.fs.Path(folder)
    fs = root.getFileSystem(conf)
    codecs = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(conf)

    def first_line(status) -> tuple[str, str]:
        path = status.getPath()
        stream, codec = fs.open(path), codecs.getCodec(path)
        try:
            text = jvm.java.io.InputStreamReader(codec.createInputStream(stream) if codec else stream, "UTF-8")
            return path.toString(), jvm.java.io.BufferedReader(text).readLine() or ""
        finally:
            stream.close()

    files = [s for s in fs.listStatus(root) if s.isFile() and not s.getPath().getName().startswith(("_", "."))]
    with ThreadPoolExecutor(max_workers=16) as pool:
        return dict(pool.map(first_line, files))


def check_headers(spark: SparkSession, folder: str, dialect: Dialect, columns: list[str]) -> None:
    """Raise ``ValueError`` if a file in ``folder`` doesn't begin with the expected column names."""
    wrong = [
        path for path, line in first_lines(spark, folder).items()
        if line and next(csv.reader([line], delimiter=dialect.sep, quotechar=dialect.quote)) != columns
    ]
    if wrong:
        raise ValueError(f"files with an unexpected header: {sorted(wrong)[:5]}")


def drop_header_rows(df: DataFrame) -> DataFrame:
    """Rows of a parsed table that are not a repeat of its header line.

    Spark's reader drops only the first line of each file; a header repeated inside a
    file comes through as a row whose every value equals its column name.
    """
    is_header = F.lit(True)
    for c in df.columns:
        is_header = is_header & F.col(c).eqNullSafe(F.lit(c))
    return df.where(~is_header)


def csv_writer(df: DataFrame, dialect: Dialect = COMMA_QUOTE, lossless: bool = False) -> DataFrameWriter:
    writer = (
        df.write.option("header", True)
        .option("sep", dialect.sep)
        .option("quote", dialect.quote)
        .option("escape", dialect.escape)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )
    if lossless:
        writer = writer.option("nullValue", NULL_MARKER).option("emptyValue", dialect.quote * 2)
    else:
        writer = writer.option("emptyValue", "")
    return writer


def _copy_piece(piece: tuple[str, int, str, int, int]) -> None:
    """Copy ``size`` bytes from ``start`` of one file to ``place`` in another."""
    source, start, target, place, size = piece
    with open(source, "rb") as f, open(target, "r+b") as out:
        f.seek(start)
        out.seek(place)
        while size and (data := f.read(min(size, 1 << 20))):
            out.write(data)
            size -= len(data)


def _write_joined(df: DataFrame, path: str, dialect: Dialect, lossless: bool) -> None:
    """Write one file by many tasks: each writes its rows apart, then copies them to their place in the file."""
    spark = df.sparkSession
    csv_writer(df.limit(0), dialect, lossless).mode("errorifexists").csv(path)
    parts = f"{path}/_parts"
    csv_writer(df, dialect, lossless).option("header", False).mode("errorifexists").csv(parts)
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def data_files(at) -> list[tuple[str, int]]:
        files = [s for s in fs.listStatus(at) if s.isFile() and not s.getPath().getName().startswith(("_", "."))]
        return sorted((s.getPath().toUri().getPath(), s.getLen()) for s in files)

    ((target, place),) = data_files(folder)
    # The checksum of the header alone no longer holds.
    checksum = fs.getChecksumFile(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(target))
    fs.getRawFileSystem().delete(checksum, False)
    pieces = []
    parts_folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(parts)
    for source, size in data_files(parts_folder):
        pieces += [(source, a, target, place + a, min(PIECE_BYTES, size - a)) for a in range(0, size, PIECE_BYTES)]
        place += size
    if pieces:
        spark.sparkContext.parallelize(pieces, len(pieces)).foreach(_copy_piece)
    fs.delete(parts_folder, True)


def write_csv(
    df: DataFrame,
    path: str,
    dialect: Dialect = COMMA_QUOTE,
    single_file: bool = False,
    lossless: bool = False,
) -> None:
    """Write ``df`` as CSV with a header in every part file; never overwrites.

    By default every task writes its own part file.  ``single_file`` joins these to one
    file, side by side, where the file system lets tasks write at any place of a file (``file:``).
    Elsewhere one task writes all rows.
    """
    if lossless:
        df = df.select(*[escaped(c) if kind == "string" else F.col(c) for c, kind in df.dtypes])
    if single_file:
        context = df.sparkSession.sparkContext
        if context._jvm.org.apache.hadoop.fs.Path(path).getFileSystem(context._jsc.hadoopConfiguration()).getUri().getScheme() == "file":
            return _write_joined(df, path, dialect, lossless)
        df = df.repartition(1)
    csv_writer(df, dialect, lossless).mode("errorifexists").csv(path)


def convert_dialect(
    spark: SparkSession,
    source: str,
    target: str,
    source_dialect: Dialect = SEMICOLON_PIPE,
    target_dialect: Dialect = COMMA_QUOTE,
) -> None:
    """Rewrite delimited files from one dialect to another, keeping every value."""
    write_csv(read_csv(spark, source, source_dialect), target, target_dialect)
