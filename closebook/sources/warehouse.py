"""Warehouse storage layers, from archived batches to the published report."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from closebook import schemas
from closebook.intervals import Interval
from closebook.session import generate_unique_name, new_work_folder
from closebook.sources.archive import BatchArchive
from closebook.sources.change_log import LoggedTable, StagingTable
from closebook.sources.folders import RunFolders
from closebook.sources.layouts import MAX_BUCKETS, ByHash, ByMonth, Layout
from closebook.sources.table import Table

BUCKETS_SETTING = "spark.closebook.symbolBuckets"
DEFAULT_BUCKETS = 8


class Warehouse:
    """The tables under `root`, which defaults to a new folder in the session's shared folder.

    Layers updated by date range are partitioned by month, and those updated by symbol are
    hash-bucketed. Raw history and staging use both. Bucket counts scale with data size.
    If `gzip_archive` is set, new CSV batches are compressed; an archive may mix both formats.
    """

    def __init__(
        self, spark: SparkSession, root: str | None = None, gzip_archive: bool = False
    ) -> None:
        self.spark = spark
        self.root = root or new_work_folder(spark)
        self.has_default_root = not root
        configured_buckets = int(spark.conf.get(BUCKETS_SETTING, "0"))
        self.buckets = configured_buckets or DEFAULT_BUCKETS
        self.buckets_per_month = min(configured_buckets or 1, MAX_BUCKETS)
        self._gzip_archive = gzip_archive
        self._own = RunFolders(spark)

    @property
    def archive(self) -> BatchArchive:
        """The CSV archive of all fetched batches."""
        return BatchArchive(
            self.spark, f"{self.root}/archive", self.buckets, self._gzip_archive
        )

    @property
    def batches(self) -> Table:
        """Typed rows from bulk-loaded CSV files, bucketed by batch name."""
        return self.hashed("batches", "batch_name", schemas.BATCH_BARS)

    @property
    def raw(self) -> LoggedTable:
        """The latest loaded history for all symbols, with unrounded values and string dates."""
        layout = ByMonth("date", "ticker", self.buckets_per_month)
        root = f"{self.root}/raw"
        return LoggedTable(self.spark, root, schemas.RAW_HISTORY, layout, own=self._own)

    @property
    def applied_loads(self) -> Table:
        """Logged loads that have been applied to raw history. All others are pending."""
        return self.table("applied_loads", schemas.FEED_LOADS)

    @property
    def staging(self) -> StagingTable:
        """Typed, rounded and deduplicated bars, with the same partitioning as raw history."""
        layout = ByMonth("report_date", "ticker", self.raw.layout.buckets)
        root = f"{self.root}/staging"
        return StagingTable(
            self.spark, root, schemas.STAGED_BARS, layout, resizes=False, own=self._own
        )

    def own_staging(self, mode: str) -> Table:
        """Return a separate staging table for a job that does not mirror raw history."""
        return self.monthly(f"{mode}/staging", "report_date", schemas.STAGED_BARS)

    @property
    def mart(self) -> Table:
        """The data mart of closing metrics."""
        return self.hashed("mart", "ticker", schemas.CLOSING_METRICS)

    @property
    def report(self) -> Table:
        """The published metrics, with all columns stored as strings."""
        return self.monthly("report", "report_date", schemas.REPORT_SHEET)

    def snapshots(self, period: Interval) -> Table:
        """Return the table of typed batches last fetched for `period`, bucketed by batch name."""
        return self.hashed(
            f"snapshots/{period.start}_{period.end}", "batch_name", schemas.BATCH_BARS
        )

    def quarantine(self, name: str) -> Table:
        """Return a table of rows quarantined for manual review."""
        return self.table(f"quarantine/{name}")

    def table(
        self, name: str, schema: StructType | None = None, layout: Layout | None = None
    ) -> Table:
        """Return a warehouse table by name."""
        return Table(self.spark, f"{self.root}/{name}", schema, layout, own=self._own)

    def monthly(
        self, name: str, date_column: str, schema: StructType | None = None
    ) -> Table:
        """Return a table partitioned by month, for updates by date range."""
        return self.table(name, schema, ByMonth(date_column))

    def hashed(self, name: str, column: str, schema: StructType | None = None) -> Table:
        """Return a table hash-bucketed on `column`, for updates by that key."""
        return self.table(name, schema, ByHash(column, self.buckets))

    def discard_replaced(self, *tables: Table) -> None:
        """Delete files that this instance wrote to `tables` and that are no longer referenced.

        Files from other runs are kept. DataFrames read from a deleted snapshot must not be reused.
        """
        self._own.remove_among(
            folder for table in tables for folder in table.unused_folders()
        )

    def new_export_folder(self, name: str) -> str:
        """Return a unique output path for the named export, leaving earlier exports intact."""
        return f"{self.root}/exports/{name}/{generate_unique_name()}"

    def progress_folder(self, name: str) -> str:
        """Return the checkpoint location for a stream or schedule."""
        return f"{self.root}/progress/{name}"
