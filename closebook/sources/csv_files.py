"""CSV readers and writers configured for lossless round trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from closebook.operators.ranking import number_rows

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Fields may contain line breaks, so files are not splittable and their size must be capped.
MAX_FILE_LINES = 1_000_000

_BATCH_FILE_PATTERN = r"^(.+)__(\d{8})_(\d{8})\.csv\z"


def csv_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer that emits a header, nulls as empty fields and empty strings as `""`."""
    return df.write.format("csv").options(
        **_CSV_OPTIONS, maxRecordsPerFile=MAX_FILE_LINES
    )


def csv_reader(spark: SparkSession, schema: StructType) -> DataFrameReader:
    """Return a reader that maps columns by position and fails on malformed values in used ones."""
    # Empty fields are read as null regardless; the default `nullValue` would also make `""` null.
    reader = spark.read.format("csv").schema(schema)
    return reader.options(
        **_CSV_OPTIONS, multiLine=True, mode="FAILFAST", nullValue="\0"
    )


def read_batch_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder of `<symbol>__<start>_<end>.csv` files as the `csv_batches` input table.

    Files are numbered by modification time. An invalid file name fails the read, and Spark skips
    zero-byte files. The symbol is parsed from the file name, where any hyphens have been removed.
    """
    files = spark.read.text(folder, wholetext=True, pathGlobFilter="*.csv").selectExpr(
        "value AS content",
        "_metadata.file_name",
        "_metadata.file_modification_time AS written_at",
    )
    symbol, start, end = (
        F.regexp_extract("file_name", _BATCH_FILE_PATTERN, group) for group in (1, 2, 3)
    )
    invalid_name_error = F.raise_error(
        F.concat(F.lit("not the name of a batch: "), "file_name")
    )
    return number_rows(files, [], [F.col("written_at"), F.col("file_name")]).select(
        F.col("row_no").alias("file_id"),
        "file_name",
        F.when(symbol != "", symbol).otherwise(invalid_name_error).alias("symbol"),
        F.to_date(start, "yyyyMMdd").alias("start_date"),
        F.to_date(end, "yyyyMMdd").alias("end_date"),
        "content",
    )


def export_ordered(df: DataFrame, sort_columns: list[str], folder: str) -> None:
    """Write `df` to a new folder, globally sorted (nulls last) across files in name order."""
    csv_writer(df.orderBy(*map(F.asc_nulls_last, sort_columns))).save(folder)
