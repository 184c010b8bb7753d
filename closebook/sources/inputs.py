"""Readers for a data folder's input tables. Each is a file or folder named `<name>.parquet`."""

from __future__ import annotations

from collections.abc import Container

from pyspark.sql import DataFrame, SparkSession

from closebook.schemas import INPUTS, RAW_BARS
from closebook.sources.layouts import PartitionFilter
from closebook.sources.warehouse import Warehouse

FILES_PER_BATCH_SETTING = "spark.closebook.filesPerBatch"


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table as landed, using its declared schema."""
    return spark.read.schema(INPUTS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def read_history(
    spark: SparkSession, data_dir: str, months: Container[int] | None = None
) -> DataFrame:
    """Read the current raw bars from the warehouse in `data_dir`, falling back to `raw_bars`.

    `months` prunes warehouse partitions only; `raw_bars` is always read in full.
    """
    history = Warehouse(spark, data_dir).raw
    if history.exists():
        return history.read(PartitionFilter(months)).select(*RAW_BARS.names)
    return read_input(spark, data_dir, "raw_bars")


def read_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the current report from the warehouse in `data_dir`, falling back to `report_sheet`."""
    report = Warehouse(spark, data_dir).report
    return (
        report.read()
        if report.exists()
        else read_input(spark, data_dir, "report_sheet")
    )


def pending_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loads in `feed_loads` that are not yet reflected in `read_history`."""
    loads = read_input(spark, data_dir, "feed_loads")
    applied = Warehouse(spark, data_dir).applied_loads
    return (
        loads.join(applied.read(), "load_id", "left_anti")
        if applied.exists()
        else loads
    )


def stream_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table as a streaming file source."""
    reader = spark.readStream.schema(INPUTS[table_name])
    if files_per_batch := spark.conf.get(FILES_PER_BATCH_SETTING, None):
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The streaming file source rejects a single file's path, but accepts a glob that matches it.
    return reader.parquet(f"{data_dir}/{{{table_name}.parquet}}")
