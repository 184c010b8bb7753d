"""Change tracking for table writes, so downstream tables can be refreshed incrementally.

    <root>/changes/partitions/<version>/*.parquet
    <root>/changes/symbols/<version>/*.parquet
    <root>/mirrors/<version>

Changes are logged before a write is published, and the source version is recorded afterwards. A job
that fails in between may cause redundant work, but never a missed change.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebook.operators.closing import find_changed_symbols
from closebook.sources.folders import Folder
from closebook.sources.table import Table


class LoggedTable(Table):
    """A table that records the partitions affected by each write in a Parquet change log."""

    def changed_since(self, version: int | None) -> set[int] | None:
        """Return partitions written or emptied after `version`, or None if all may have changed."""
        if not version:
            return None
        version_names = self._names_after(version)
        if not version_names:
            return set()
        if not set(version_names) <= set(self._names_in("changes/partitions")):
            return None
        entries = self._entries("partitions", version_names, "partition int").collect()
        changed = {entry.partition for entry in entries}
        return None if None in changed else changed

    def _before_publish(
        self, version: int, removed: Mapping[str, int] | None, added: Mapping[str, int]
    ) -> None:
        # No downstream table can have been built from this one before its first write.
        if version == 1:
            return
        # A null partition marks all partitions as changed.
        changed = (
            [None] if removed is None else sorted({*removed.values(), *added.values()})
        )
        partitions = F.explode(F.lit(changed).cast("array<int>")).alias("partition")
        self._log(
            "partitions",
            version,
            self.spark.range(1, numPartitions=1).select(partitions),
        )

    def _log(self, kind: str, version: int, entries: DataFrame) -> None:
        entries.write.mode("append").parquet(
            f"{self.root}/changes/{kind}/{_format_version(version)}"
        )

    def _entries(self, kind: str, version_names: list[str], schema: str) -> DataFrame:
        paths = (f"{self.root}/changes/{kind}/{name}" for name in version_names)
        return self.spark.read.schema(schema).parquet(*paths).distinct()

    def _names_after(self, version: int) -> list[str]:
        return [_format_version(v) for v in range(version + 1, self.version + 1)]


class StagingTable(LoggedTable):
    """A table of staged bars. Partition-level writes also log the symbols whose closes changed."""

    def symbols_changed_since(self, version: int | None) -> DataFrame | None:
        """Return symbols whose closes changed after `version`, or None if all may have changed."""
        if self.changed_since(version) is None:
            return None
        return self._entries("symbols", self._names_after(version), "symbol string")

    def _before_publish(
        self, version: int, removed: Mapping[str, int] | None, added: Mapping[str, int]
    ) -> None:
        if removed is not None:
            before, after = (
                self._rows_in(folders, self.schema) for folders in (removed, added)
            )
            self._log("symbols", version, find_changed_symbols(before, after))
        super()._before_publish(version, removed, added)


def record_source_version(table: Table, source_version: int) -> Table:
    """Record the source table version that the current version of `table` was built from."""
    _source_versions_folder(table).publish_text(
        _format_version(table.version), str(source_version)
    )
    return table


def get_source_version(table: Table) -> int | None:
    """Return the version from `record_source_version`, or None if unset or `table` changed since."""
    folder = _source_versions_folder(table)
    name = _format_version(table.version)
    return int(folder.read_text(name)) if folder.last_name() == name else None


def _source_versions_folder(table: Table) -> Folder:
    return Folder(table.spark, f"{table.root}/mirrors")


def _format_version(version: int) -> str:
    return f"{version:010d}"
