"""Jobs that load CSV files delivered as text. Each file is accepted or rejected as a whole."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.operators.csv_batches import parse_file_bars, rejected_files
from closebook.operators.loads import drop_superseded_rows
from closebook.schemas import RAW_BARS
from closebook.session import ensure_min_parallelism
from closebook.sources.changes import replace_keys
from closebook.sources.inputs import read_input
from closebook.sources.table import Table
from closebook.sources.warehouse import Warehouse


def quarantine_invalid_files(files_df: DataFrame, quarantine_table: Table) -> DataFrame:
    """Quarantine invalid files with their rejection reason and return the valid files."""
    # Parsing text costs far more per byte than the other inputs, so ensure enough parallelism.
    partitioned_df = ensure_min_parallelism(files_df)
    replace_keys(
        quarantine_table, files_df.select("file_id"), rejected_files(partitioned_df)
    )
    return partitioned_df.join(
        quarantine_table.read().select("file_id"), "file_id", "left_anti"
    )


def load_csv_batches(
    spark: SparkSession, data_dir: str, *, root: str | None = None
) -> DataFrame:
    """Load CSV files as batches keyed by file name and return all stored batches.

    The latest valid file for each name replaces that batch, even if it has no data lines. Other
    batches are unchanged.
    """
    warehouse = Warehouse(spark, root)
    files_df = read_input(spark, data_dir, "csv_batches")
    valid_df = quarantine_invalid_files(
        files_df, warehouse.quarantine("rejected_files")
    )
    latest_df = valid_df.groupBy("file_name").agg(F.max("file_id").alias("file_id"))
    batch_name = F.regexp_replace("file_name", r"\.csv\z", "")
    latest_df = latest_df.select("file_id", batch_name.alias("batch_name"))
    bars_df = parse_file_bars(valid_df.join(latest_df, "file_id"), "batch_name")
    return replace_keys(
        warehouse.batches, latest_df.select("batch_name"), bars_df
    ).read()


def restore_from_archive(
    spark: SparkSession, data_dir: str, *, root: str | None = None
) -> DataFrame:
    """Rebuild lost raw history by replaying the valid CSV files as range loads, oldest first.

    Each restored row carries its source `file_id`. The result is written to a separate table so it
    can be verified before replacing existing data. Rejected files are quarantined.
    """
    warehouse = Warehouse(spark, root)
    files_df = read_input(spark, data_dir, "csv_batches")
    valid_df = quarantine_invalid_files(
        files_df, warehouse.quarantine("rejected_files")
    )
    loads_df = valid_df.withColumnRenamed("file_id", "load_id")
    history_df = drop_superseded_rows(
        parse_file_bars(loads_df, "load_id", "symbol"), loads_df, symbol_column="symbol"
    )
    restored_df = history_df.select(F.col("load_id").alias("file_id"), *RAW_BARS.names)
    return warehouse.table("restored_raw").replace(restored_df).read()
