"""Validation and parsing of CSV files stored as one row of text per file.

Each file is validated within its own row, so its lines are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebook.functions import csv_lines
from closebook.functions.evaluation import evaluate_once

# The header is line 1.
FIRST_DATA_LINE = 2


def rejected_files(files_df: DataFrame) -> DataFrame:
    """Return files that are empty or have an invalid line, with the first error as `reason`.

    A header-only file is valid.
    """
    invalid_lines = F.filter(_lines(), lambda line: ~csv_lines.is_valid_line(line))
    first_error = F.get(
        F.transform(F.slice(invalid_lines, 1, 1), csv_lines.line_error), 0
    )
    reason = F.when(F.col("content") == "", "no content").otherwise(first_error)
    return files_df.withColumn("reason", evaluate_once(reason)).filter(
        "reason IS NOT NULL"
    )


def parse_file_bars(valid_files_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Parse valid files into raw bars, preceded by the file-level `extra_columns`."""
    lines_df = valid_files_df.select(*extra_columns, F.explode(_lines()).alias("line"))
    fields_df = lines_df.select(
        *extra_columns, csv_lines.split_fields(F.col("line")).alias("fields")
    )
    return fields_df.select(*extra_columns, *csv_lines.bar_columns(F.col("fields")))


def bad_lines(files_df: DataFrame) -> DataFrame:
    """Return `file_id, file_name, line_no, line, reason` for every line that would fail a load."""
    lines_df = files_df.select(
        "file_id", "file_name", F.posexplode(_lines()).alias("position", "line")
    )
    line = F.col("line")
    return lines_df.filter(~csv_lines.is_valid_line(line)).select(
        "file_id",
        "file_name",
        (F.col("position") + FIRST_DATA_LINE).cast("long").alias("line_no"),
        line,
        csv_lines.line_error(line).alias("reason"),
    )


def summarize_file_validation(
    files_df: DataFrame, invalid_lines_df: DataFrame
) -> DataFrame:
    """Return each file's line counts and `accepted` flag, given the `bad_lines` output."""
    line_counts_df = files_df.select(
        "file_id",
        "file_name",
        F.size(_lines()).cast("long").alias("data_lines"),
        F.expr("content != '' AS has_content"),
    )
    errors_df = invalid_lines_df.groupBy("file_id").agg(
        F.count("*").alias("bad_lines"), F.min("line_no").alias("first_bad_line")
    )
    summary_df = line_counts_df.join(errors_df, "file_id", "left").fillna(
        {"bad_lines": 0}
    )
    is_accepted = F.expr("has_content AND bad_lines = 0")
    return summary_df.withColumn("accepted", is_accepted).drop("has_content")


def _lines() -> Column:
    return csv_lines.split_data_lines(F.col("content"))
