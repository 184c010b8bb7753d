"""Archive of all loaded batches, stored as plain seven-column CSV files.

A batch holds one symbol's bars for one requested date range and is only a few kilobytes. To avoid
the small files problem, batches are hashed by name into buckets (the `shelf` column). Each bucket is
one file in which a batch's lines are contiguous. A catalog records each batch's bucket and line
range. Storing a name again only updates its catalog entry, so other batches are unaffected.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from closebook.intervals import Interval
from closebook.joins import skew_join
from closebook.schemas import BATCH_BARS, DAY, LONG, RAW_BARS, TEXT, build_schema
from closebook.session import (
    generate_unique_name,
    materialize,
    run_concurrently,
    estimate_input_bytes,
    repartition_by_size,
)
from closebook.sources.changes import replace_keys
from closebook.sources.csv_files import csv_reader, csv_writer
from closebook.sources.layouts import ByHash
from closebook.sources.table import Table

_BATCH = build_schema(batch_name=TEXT, symbol=TEXT, start_date=DAY, end_date=DAY)
_CATALOG = build_schema(_BATCH, run=TEXT, shelf=LONG, lines=LONG, last_line=LONG)
_ARCHIVED_BARS = build_schema(RAW_BARS, run=TEXT, shelf=LONG)

# Maximum Parquet input bytes per bucket, because a single task sorts an entire bucket.
SHELF_BYTES = 4 << 20

_FAST_GZIP = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}


class BatchArchive:
    """Named CSV batches under `root`. Each run uses `buckets` buckets, or more for large inputs."""

    def __init__(
        self, spark: SparkSession, root: str, buckets: int, gzip: bool = False
    ) -> None:
        self.spark = spark
        self.catalog = Table(spark, f"{root}/catalog", _CATALOG)
        self._files = f"{root}/files"
        self._buckets = buckets
        self._compression = _FAST_GZIP if gzip else {}

    def store(
        self, batches: DataFrame, bars: DataFrame, join_keys: list[str]
    ) -> DataFrame:
        """Upsert batches by name and return their bars as read back from the archive.

        `batches` has one row per `batch_name`, with `symbol`, `start_date` and `end_date`. The raw
        `bars` are matched to batches on `join_keys`, which must include `ticker`.
        """
        run_id = generate_unique_name()
        scale_factor = math.ceil(
            estimate_input_bytes(bars) / (self._buckets * SHELF_BYTES)
        )
        layout = ByHash("batch_name", self._buckets * max(scale_factor, 1))
        entries = batches.withColumns(
            {"run": F.lit(run_id), "shelf": layout.partition(batches)}
        )
        lookup = entries.withColumn("ticker", F.col("symbol")).select(
            *join_keys, "batch_name", "shelf"
        )
        lines = skew_join(bars, lookup, join_keys)

        line_counts = lines.groupBy("batch_name").agg(F.count("*").alias("lines"))
        last_line = F.sum("lines").over(
            Window.partitionBy("shelf").orderBy("batch_name")
        )
        entries = entries.join(line_counts, "batch_name", "left").fillna({"lines": 0})
        bucketed = lines.repartition(layout.buckets, "batch_name")
        bucketed = bucketed.sortWithinPartitions("shelf", "batch_name", "date")
        writer = csv_writer(bucketed.select(*RAW_BARS.names, "shelf"))
        writer = writer.options(maxRecordsPerFile=0, **self._compression)
        entries, _ = run_concurrently(
            self.spark,
            lambda: materialize(entries.withColumn("last_line", last_line)),
            lambda: writer.partitionBy("shelf").save(f"{self._files}/run={run_id}"),
        )
        replace_keys(self.catalog, entries.select("batch_name"), entries)
        return self._bars(entries, [run_id])

    def read(self) -> DataFrame:
        """Return the bars of all batches, with their batch names."""
        entries = self.catalog.read()
        return self._bars(
            entries, [row.run for row in entries.select("run").distinct().collect()]
        )

    def find(self, name: str) -> DataFrame:
        """Return the bars of the named batch, scanning only its bucket."""
        return self._one(self.catalog.read().filter(F.col("batch_name") == name))

    def find_range(self, symbol: str, interval: Interval) -> DataFrame:
        """Return the most recently archived bars for this exact symbol and date range."""
        same_range = (F.col("start_date") == interval.start) & (
            F.col("end_date") == interval.end
        )
        return self._one(
            self.catalog.read().filter((F.col("symbol") == symbol) & same_range)
        )

    def _one(self, entries: DataFrame) -> DataFrame:
        latest = entries.orderBy(F.desc("run")).limit(1)
        entry = latest.first()
        if entry is None:
            raise LookupError("the archive holds no such batch")
        return self._bars(latest, [entry.run], entry.shelf)

    def _bars(
        self, entries: DataFrame, run_ids: list[str], bucket: int | None = None
    ) -> DataFrame:
        """Read the entries' line ranges, matching lines to entries by union and forward fill."""
        if not run_ids:
            return self.spark.createDataFrame([], BATCH_BARS)
        reader = csv_reader(self.spark, _ARCHIVED_BARS).option("basePath", self._files)
        lines = reader.load([f"{self._files}/run={run_id}" for run_id in run_ids])
        if bucket is not None:
            lines = lines.filter(F.col("shelf") == bucket)
        file_window = Window.partitionBy("run", "shelf")
        # A single task reads each file, so the generated IDs increase in line order.
        lines = lines.withColumn("serial", F.monotonically_increasing_id())
        entry = F.struct("batch_name", "last_line").alias("entry")
        start_markers = entries.filter("lines > 0").select(
            "run", "shelf", entry, F.expr("last_line - lines + 1 AS line")
        )
        line_number = F.row_number().over(
            file_window.orderBy(F.asc_nulls_last("serial"))
        )
        filled_entry = F.last("entry", ignorenulls=True).over(
            file_window.orderBy("line", "serial")
        )
        combined = lines.unionByName(start_markers, allowMissingColumns=True)
        if bucket is None:
            combined = repartition_by_size(combined, "run", "shelf")
        return (
            combined.withColumn("line", F.coalesce("line", line_number))
            .withColumn("entry", filled_entry)
            .filter("serial IS NOT NULL AND line <= entry.last_line")
            .select("entry.batch_name", *RAW_BARS.names)
        )
