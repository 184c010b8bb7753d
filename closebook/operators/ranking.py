"""Consecutive row numbers over groups too large for one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closebook.session import materialize


def number_rows(
    df: DataFrame, group_keys: list[str], order_by: list[Column]
) -> DataFrame:
    """Add a 1-based `row_no` per group, sorted by `order_by`, and the group size as `group_rows`.

    Range partitioning splits the groups into evenly sized chunks. Its boundaries are sampled, so
    the sorted rows are materialized before being read twice.
    """
    sorted_df = df.repartitionByRange(*group_keys, *order_by).sortWithinPartitions(
        *group_keys, *order_by
    )
    return _number_chunks(
        materialize(_with_chunk_ids(sorted_df, F.spark_partition_id())), group_keys
    )


def number_lines(lines_df: DataFrame) -> DataFrame:
    """Add `row_no` to a scan of unsplit files, numbering lines across files in file name order.

    Serial ids depend on how files are packed into tasks, so they are materialized before being
    read twice.
    """
    materialized_df = materialize(
        _with_chunk_ids(lines_df, F.col("_metadata.file_name"))
    )
    return _number_chunks(materialized_df, []).drop("group_rows")


def _with_chunk_ids(df: DataFrame, chunk_id: Column) -> DataFrame:
    """Add `chunk` and a `serial` id that is consecutive within a task, and so within a chunk."""
    return df.withColumns(
        {"chunk": chunk_id, "serial": F.monotonically_increasing_id()}
    )


def _number_chunks(df: DataFrame, group_keys: list[str]) -> DataFrame:
    """Derive row numbers from a running total of chunk sizes to avoid shuffling the rows."""
    chunks_df = df.groupBy(*group_keys, "chunk").agg(
        F.count("*").alias("chunk_rows"), F.max("serial").alias("last_serial")
    )
    group_window = Window.partitionBy(*group_keys)
    last_row_no = F.sum("chunk_rows").over(group_window.orderBy("chunk"))
    offsets_df = chunks_df.select(
        *group_keys,
        "chunk",
        (last_row_no - F.col("last_serial")).alias("offset"),
        F.sum("chunk_rows").over(group_window).alias("group_rows"),
    )
    joined_df = df.join(materialize(offsets_df), [*group_keys, "chunk"])
    return joined_df.withColumn("row_no", F.expr("serial + offset")).drop(
        "chunk", "serial", "offset"
    )
