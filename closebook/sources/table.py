"""Versioned Parquet tables with atomic writes.

Overwriting Parquet in place loses data if the job fails midway, and dynamic partition overwrite
leaves stale rows in a partition that should have become empty. Instead, every write goes to a new
folder and is then committed by a versioned manifest that lists the table's folders:

    <root>/data/<write>/part=<n>/*.parquet
    <root>/versions/0000000007.json

Uncommitted writes are never visible, and a write may safely read from its target table. Concurrent
writers are not supported. Writes never delete files; use `unused_folders` for a retention policy.
"""

from __future__ import annotations

import json
from collections.abc import Container, Iterable, Mapping
from dataclasses import asdict, dataclass, field, fields, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from closebook.session import limit_task_size
from closebook.sources.folders import Folder, RunFolders
from closebook.sources.layouts import PARTITION, PartitionFilter, Layout


@dataclass(frozen=True)
class _Version:
    number: int = 0
    layout: str | None = None
    schema: dict | None = None
    mark: int | None = None
    buckets: int | None = None
    partition_of_folder: dict[str, int] = field(default_factory=dict)


class Table:
    """A versioned Parquet table. With a declared schema, it reads as empty until its first write.

    Writes take two options. `mark` is a monotonically increasing ID, such as a micro-batch ID, that
    is committed with the data. Repeating the last mark skips the write, making retries idempotent.
    A lower mark means the writer has lost its checkpoint and raises an error. `clustered` indicates
    that each task already holds only a few partitions, so the pre-write shuffle that prevents small
    files is skipped.

    If `resizes` is set, a full overwrite scales up the bucket count of `layout` to fit the data.
    Written folders are tracked in `own`.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType | None = None,
        layout: Layout | None = None,
        resizes: bool = True,
        own: RunFolders | None = None,
    ) -> None:
        self.spark = spark
        self.root = root
        self.schema = schema
        self._declared = layout
        self._resizes = resizes
        self._own = own or RunFolders(spark)
        self._versions = Folder(spark, f"{root}/versions")

    @property
    def layout(self) -> Layout | None:
        """The declared layout, with the bucket count from the latest write."""
        return self._layout_of(self._current())

    @property
    def version(self) -> int:
        """The current version, equal to the number of committed writes."""
        return self._current().number

    @property
    def mark(self) -> int | None:
        """The most recently committed mark."""
        return self._current().mark

    def exists(self) -> bool:
        return self.version > 0

    def read(self, partitions: Container[int] | None = None) -> DataFrame:
        """Read a snapshot of `partitions` (default: all). Later writes are not visible in it."""
        current = self._current()
        if self.schema is None and current.schema is None:
            raise FileNotFoundError(f"no table at {self.root}")
        folders = [
            folder
            for folder, partition in current.partition_of_folder.items()
            if partitions is None or partition in partitions
        ]
        return self._rows_in(
            folders, self.schema or StructType.fromJson(current.schema)
        )

    def partitions_of(self, df: DataFrame) -> set[int]:
        """Return the partition IDs of the rows in `df`. Only the layout's column is required."""
        return _collect_distinct(
            df, self.layout.partition(df) if self._declared else F.lit(0)
        )

    def cells(
        self, months: Container[int] | None = None, symbols: DataFrame | None = None
    ) -> PartitionFilter:
        """Build a partition filter for `months` and `symbols` on a table partitioned by month."""
        layout = self.layout
        if symbols is None or layout.buckets == 1:
            return PartitionFilter(months)
        keys_df = symbols.select(F.col("symbol").alias(layout.key))
        return PartitionFilter(
            months, _collect_distinct(keys_df, layout.bucket(keys_df))
        )

    def find(self, value: str | Column) -> DataFrame:
        """Return rows whose layout column equals `value`, scanning only the matching partition."""
        lookup_df = self.spark.range(1).select(F.lit(value).alias(self.layout.column))
        return self.read(self.partitions_of(lookup_df)).filter(
            F.col(self.layout.column) == value
        )

    def cluster(self, df: DataFrame) -> DataFrame:
        """Shuffle `df` by partition in preparation for a `clustered` write."""
        if (layout := self.layout) is None:
            return df
        return layout.gather(df.withColumn(PARTITION, layout.partition(df))).drop(
            PARTITION
        )

    def create(self, df: DataFrame) -> Table:
        """Create the table from `df` if it does not exist."""
        return self if self.exists() else self.replace(df)

    def append(self, df: DataFrame, *, mark: int | None = None) -> Table:
        """Append `df` as new files, creating the table if it does not exist."""
        return self.replace(df, partitions=(), mark=mark)

    def replace(
        self,
        df: DataFrame,
        partitions: Container[int] | None = None,
        *,
        mark: int | None = None,
        clustered: bool = False,
    ) -> Table:
        """Atomically truncate `partitions` (default: all) and insert `df`.

        Rows that belong to other partitions are appended to those partitions.
        """
        current = self._current()
        if mark is not None and current.mark is not None:
            if mark < current.mark:
                raise ValueError(
                    f"{self.root} is already at mark {current.mark}, past {mark}"
                )
            if mark == current.mark:
                return self
        if self.schema is not None:
            df = df.select(*self.schema.names).to(self.schema)
        full_overwrite = partitions is None or not current.number
        retained, removed = {}, {}
        for folder, partition in current.partition_of_folder.items():
            (removed if full_overwrite or partition in partitions else retained)[
                folder
            ] = partition
        layout = self._layout_of(current)
        if layout and full_overwrite:
            layout = self._declared.sized_for(df) if self._resizes else self._declared
        added = self._write(df, layout, clustered)
        version = _Version(
            number=current.number + 1,
            layout=str(layout),
            schema=df.schema.jsonValue(),
            mark=current.mark if mark is None else mark,
            buckets=getattr(layout, "buckets", None),
            partition_of_folder=retained | added,
        )
        self._before_publish(version.number, None if full_overwrite else removed, added)
        self._versions.publish_text(
            _file_name(version.number), json.dumps(asdict(version))
        )
        return self

    def compact(self) -> Table:
        """Rewrite the table to compact the small files left by repeated appends."""
        return self.replace(self.read())

    def unused_folders(self) -> list[str]:
        """List unreferenced write and partition folders from superseded or uncommitted writes."""
        referenced = self._current().partition_of_folder
        referenced_parents = {folder.rpartition("/")[0] for folder in referenced}
        folders = []
        for write_dir in (f"data/{name}" for name in self._names_in("data")):
            leaf_dirs = (
                self._names_in(write_dir) if write_dir in referenced_parents else []
            )
            folders += [f"{write_dir}/{leaf}" for leaf in leaf_dirs] or [write_dir]
        return [
            f"{self.root}/{folder}" for folder in folders if folder not in referenced
        ]

    def _before_publish(
        self, version: int, removed: Mapping[str, int] | None, added: Mapping[str, int]
    ) -> None:
        """Pre-commit hook for subclasses. Receives the removed (None for all) and added folders."""

    def _rows_in(self, folders: Iterable[str], schema: StructType) -> DataFrame:
        paths = [f"{self.root}/{folder}" for folder in folders]
        if not paths:
            null_cols = (
                F.lit(None).cast(column.dataType).alias(column.name)
                for column in schema
            )
            return self.spark.range(1).select(*null_cols).limit(0)
        return self.spark.read.schema(schema).parquet(*paths)

    def _names_in(self, folder: str) -> list[str]:
        return Folder(self.spark, f"{self.root}/{folder}").names()

    def _current(self) -> _Version:
        latest_file = self._versions.last_name()
        if latest_file is None:
            return _Version()
        manifest = json.loads(self._versions.read_text(latest_file))
        version = _Version(**{f.name: manifest.get(f.name) for f in fields(_Version)})
        if self._declared and version.layout != str(self._layout_of(version)):
            raise ValueError(
                f"{self.root} is laid out by {version.layout}, not {self._declared}"
            )
        return version

    def _layout_of(self, version: _Version) -> Layout | None:
        if version.buckets and hasattr(self._declared, "buckets"):
            return replace(self._declared, buckets=version.buckets)
        return self._declared

    def _write(
        self, df: DataFrame, layout: Layout | None, clustered: bool
    ) -> dict[str, int]:
        """Write `df` to a new folder and return a mapping of leaf folder to partition ID."""
        data_dir = f"{self.root}/data"
        if layout is None:
            return {f"data/{self._own.write(data_dir, df.write)}": 0}
        df = df.withColumn(PARTITION, layout.partition(df))
        # Clustering done by the caller is only valid for the declared bucket count.
        if not clustered or layout != self._declared:
            df = layout.gather(df)
        # Limit task size because each task sorts all its rows by partition before writing.
        with limit_task_size(df.sparkSession):
            folder = (
                f"data/{self._own.write(data_dir, df.write.partitionBy(PARTITION))}"
            )
        leaf_dirs = self._names_in(folder)
        return {
            f"{folder}/{leaf}": int(leaf.removeprefix(f"{PARTITION}="))
            for leaf in leaf_dirs
        }


def _file_name(version: int) -> str:
    return f"{version:010d}.json"


def _collect_distinct(df: DataFrame, column: Column) -> set[int]:
    return {row[0] for row in df.select(column).distinct().collect()}
