"""Incremental ingestion of newly landed loads and CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from closebook.operators.closing import compute_metrics_from_raw
from closebook.operators.csv_batches import parse_file_bars
from closebook.operators.staging import stage_bars, filter_invalid_dates
from closebook.plans.csv_loads import quarantine_invalid_files
from closebook.plans.extract import apply_to_history
from closebook.plans.transform import (
    rebuild_symbols,
    replace_mart,
    start_warehouse,
    transform,
)
from closebook.schemas import LONG, STAGED_BARS, build_schema
from closebook.session import materialize, run_concurrently
from closebook.sources.change_log import get_source_version
from closebook.sources.changes import append_new_rows
from closebook.sources.inputs import stream_input
from closebook.sources.warehouse import Warehouse
from closebook.streaming.runner import process_available_batches

_LOAD_KEY = ["load_id", "symbol"]
_STAGED_FILE_BARS = build_schema(build_schema(file_id=LONG), STAGED_BARS)


def apply_arrivals(warehouse: Warehouse, data_dir: str, batch: DataFrame) -> None:
    """Update raw history and the mart from a micro-batch of load log rows and bars.

    Rows of `batch` without a date range are bars. If their load was already logged, it is
    reprocessed. A staging table that mirrors history is kept in sync. Every step is idempotent,
    and the log is written last.
    """
    history = warehouse.raw
    load_log = warehouse.applied_loads
    new_loads = batch.filter("start_date IS NOT NULL")
    loads_to_reprocess = load_log.read().join(
        batch.select(*_LOAD_KEY).distinct(), _LOAD_KEY, "left_semi"
    )
    pending_loads = materialize(new_loads.unionByName(loads_to_reprocess))
    if not apply_to_history(warehouse, data_dir, pending_loads):
        return

    if get_source_version(warehouse.staging):
        transform(warehouse)
    elif warehouse.mart.exists():
        symbols = pending_loads.select("symbol").distinct()
        staged = stage_bars(history.read(history.cells(symbols=symbols)))
        rebuild_symbols(warehouse, staged, symbols)
    else:
        replace_mart(warehouse, compute_metrics_from_raw(history.read()))
    append_new_rows(load_log, pending_loads)


def catch_up_loads(
    spark: SparkSession, data_dir: str, *, root: str | None = None
) -> DataFrame:
    """Apply the loads and bars that have landed since the last run, and return the mart.

    The result matches applying all loads in `load_id` order, regardless of arrival order or whether
    a load's bars land before or after it. Only the affected symbols are read and recomputed.
    """
    warehouse = Warehouse(spark, root)
    bars = stream_input(spark, data_dir, "vendor_bars").select(*_LOAD_KEY)
    process_available_batches(
        stream_input(spark, data_dir, "feed_loads").unionByName(
            bars, allowMissingColumns=True
        ),
        lambda batch, _: apply_arrivals(warehouse, data_dir, batch),
        warehouse.progress_folder("loads_and_bars"),
    )
    start_warehouse(warehouse, data_dir)
    return warehouse.mart.read()


def stream_csv_staging(
    spark: SparkSession, data_dir: str, *, root: str | None = None
) -> DataFrame:
    """Stage the bars of each valid CSV file once as it lands, and return all staged rows.

    One malformed line rejects the whole file. Rejected files and rows with invalid dates are
    quarantined. Staged rows keep their `file_id`, and a rewritten file is staged again.
    """
    warehouse = Warehouse(spark, root)
    staged = warehouse.monthly("staged_files", "report_date", _STAGED_FILE_BARS)
    rejected_files = warehouse.quarantine("streamed_rejected_files")
    invalid_date_bars = warehouse.quarantine("streamed_undated_bars")

    def process_batch(files: DataFrame, batch_id: int) -> None:
        bars = parse_file_bars(
            quarantine_invalid_files(files, rejected_files), "file_id"
        )
        run_concurrently(
            spark,
            lambda: staged.append(stage_bars(bars, keep=("file_id",)), mark=batch_id),
            lambda: invalid_date_bars.append(filter_invalid_dates(bars), mark=batch_id),
        )

    stream = stream_input(spark, data_dir, "csv_batches")
    process_available_batches(
        stream, process_batch, warehouse.progress_folder("csv_staging")
    )
    return staged.read()
