"""Lightweight metadata operations on Hadoop-compatible file systems."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrameWriter, SparkSession

from closebook.session import generate_unique_name


class Folder:
    """A folder on a Hadoop-compatible file system; it need not exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._path_class(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def names(self) -> list[str]:
        """Return the sorted entry names, excluding those that Spark treats as hidden."""
        if not self._files.exists(self._path):
            return []
        names = (
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith((".", "_")))

    def last_name(self) -> str | None:
        """Return the last entry of `names`, if any, without fetching every name from the JVM."""
        statuses = self._files.globStatus(self._child("[^._]*"))
        return statuses[-1].getPath().getName() if statuses else None

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Atomically create a text file. Raise FileExistsError if it already exists."""
        temp_path = self._child(f"_{generate_unique_name()}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        target_path = self._child(name)
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"{self.path}/{name}")

    def _child(self, name: str):
        return self._path_class(self._path, name)


class RunFolders:
    """Tracks the uniquely named folders created by one run and restricts deletion to them."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._made: set[str] = set()

    def write(self, parent: str, writer: DataFrameWriter) -> str:
        """Write Parquet to a new folder in `parent`, and return its name."""
        name = generate_unique_name()
        folder = Folder(self._spark, f"{parent}/{name}")
        writer.parquet(folder.path, mode="errorifexists")
        self._made.add(folder.path)
        return name

    def remove_among(self, paths: Iterable[str]) -> None:
        """Delete the `paths` created by `write`, whether whole folders or individual partitions."""
        paths = set(paths)
        for created_path in sorted(
            self._made & (paths | {path.rpartition("/")[0] for path in paths})
        ):
            children = (
                f"{created_path}/{name}"
                for name in Folder(self._spark, created_path).names()
            )
            for path in paths.intersection([created_path, *children]):
                folder = Folder(self._spark, path)
                folder._files.delete(folder._path, True)
