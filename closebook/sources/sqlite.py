"""Read and write tables in a SQLite file, for teams without a database server.

All executors must see the file at the same path, on a file system that supports locking. Tasks
prepare their batches in parallel, but inserts are serialized by the database lock.
"""

from __future__ import annotations

import sqlite3
import uuid
from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager
from dataclasses import dataclass
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from closebook.intervals import Interval
from closebook.schemas import DOUBLE, TEXT, build_schema
from closebook.session import ensure_min_parallelism

# Size of the ID range that `monotonically_increasing_id` reserves for each task.
_IDS_PER_TASK = 2**33
_ROWID_RANGE_PREDICATE = "rowid >= ? AND rowid < ?"
_BATCH_ROWS = 10_000
_LOCK_WAIT_SECONDS = 3600


@dataclass(frozen=True)
class SqliteDatabase:
    """A SQLite file. SQLite has no date or decimal types, so all but doubles are stored as text."""

    path: str

    def locks_out_tasks(self, spark: SparkSession) -> bool:
        """Check that the driver's write lock blocks executors, probing with one task per core."""
        db_uri = f"{Path(self.path).absolute().as_uri()}?mode=rw"

        def probe_lock(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            locked = False
            try:
                with closing(
                    sqlite3.connect(db_uri, timeout=0, uri=True)
                ) as task_connection:
                    task_connection.execute("BEGIN IMMEDIATE")
            except sqlite3.OperationalError as error:
                locked = error.sqlite_errorcode == sqlite3.SQLITE_BUSY
            yield pa.record_batch({"locked": [locked]})

        cores = spark.sparkContext.defaultParallelism
        probes_df = spark.range(cores, numPartitions=cores).mapInArrow(
            probe_lock, "locked boolean"
        )
        Path(self.path).parent.mkdir(parents=True, exist_ok=True)
        with self._connect() as connection:
            connection.execute("BEGIN IMMEDIATE")
            return all(row.locked for row in probes_df.collect())

    def has_table(self, spark: SparkSession, table: str) -> bool:
        if not Path(self.path).exists():
            return False
        with self._connect() as connection:
            return bool(connection.execute(f'PRAGMA table_info("{table}")').fetchall())

    def replace_table(
        self, table: str, df: DataFrame, text_widths: Mapping[str, int]
    ) -> None:
        """Load each row of `df` exactly once into a new table, then swap it in for `table`."""
        with self._work_table(df, text_widths) as temp_table:
            rename = f'ALTER TABLE {temp_table} RENAME TO "{table}"'
            self._transaction(f'DROP TABLE IF EXISTS "{table}"', rename)

    def replace_range(
        self,
        table: str,
        interval: Interval,
        symbols_df: DataFrame,
        bars_df: DataFrame,
        text_widths: Mapping[str, int],
    ) -> None:
        """Atomically delete the given symbols' raw bars in `interval` and insert `bars_df`.

        SQLite buffers the row IDs that a statement deletes, so each DELETE covers one ID range.
        Inserted rows keep one ID range per write task, so they can be read back in parallel.
        """
        days = ", ".join(f"'{day}'" for day in interval.days())
        cols = ", ".join(f'"{name}"' for name in bars_df.columns)
        with (
            self._work_table(bars_df, text_widths) as bars_table,
            self._work_table(symbols_df, {}) as keys_table,
            self._connect() as connection,
        ):
            predicate = f"trim(date) IN ({days}) AND ticker IN {keys_table}"
            insert = f'INSERT INTO "{table}" (rowid, {cols}) SELECT rowid + ?, * FROM {bars_table}'
            connection.execute("BEGIN IMMEDIATE")
            ranges = _id_ranges(connection, table)
            row_id_offset = ranges[-1][1] if ranges else 0
            connection.executemany(
                f'DELETE FROM "{table}" WHERE {_ROWID_RANGE_PREDICATE} AND {predicate}',
                ranges,
            )
            connection.execute(insert, [row_id_offset])
            connection.commit()

    @contextmanager
    def _work_table(
        self, df: DataFrame, text_widths: Mapping[str, int]
    ) -> Iterator[str]:
        """Load `df` into a uniquely named temporary table and yield its name."""
        name = f"work_{uuid.uuid4().hex}"
        columns = ", ".join(
            _column_definition(column, text_widths) for column in df.schema
        )
        Path(self.path).parent.mkdir(parents=True, exist_ok=True)
        self._transaction(f"CREATE TABLE {name} ({columns})")
        try:
            self._load(name, df)
            yield name
        finally:
            self._transaction(f"DROP TABLE IF EXISTS {name}")

    def _transaction(self, *statements: str) -> None:
        with self._connect() as connection:
            for statement in ("BEGIN IMMEDIATE", *statements, "COMMIT"):
                connection.execute(statement)

    def _load(self, table: str, df: DataFrame) -> None:
        """Upsert `df` by row ID. Each task has its own ID range, so retries are idempotent."""
        cols = ", ".join(f'"{name}"' for name in df.columns)
        statement = f'REPLACE INTO "{table}" (rowid, {cols}) VALUES (?{", ?" * len(df.columns)})'

        def upsert_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            with self._connect() as connection:
                for batch in batches:
                    connection.executemany(statement, _batch_to_tuples(batch))
                    connection.commit()
            return iter(())

        row_id = F.monotonically_increasing_id()
        with_id_df = _cast_to_schema(
            ensure_min_parallelism(df), _storage_schema(df.schema)
        ).select(row_id, "*")
        with_id_df.mapInArrow(upsert_batches, "nothing long").collect()

    def read_back(self, table: str, df: DataFrame) -> DataFrame:
        """Read the table loaded from `df`, using the same schema."""
        return self._read(df.sparkSession, table, df.schema, "true")

    def read_interval(
        self,
        spark: SparkSession,
        table: str,
        schema: StructType,
        column: str,
        interval: Interval,
    ) -> DataFrame:
        """Read the rows in `interval`, pushing the filter down to the database."""
        condition = f"\"{column}\" BETWEEN '{interval.start}' AND '{interval.end}'"
        return self._read(spark, table, schema, condition)

    def _read(
        self, spark: SparkSession, table: str, schema: StructType, where: str
    ) -> DataFrame:
        """Read matching rows in parallel, with one task for each write task's row ID range."""
        with self._connect() as connection:
            ranges = _id_ranges(connection, table) or [(0, 0)]
        n_tasks = len(ranges)
        query = f'SELECT * FROM "{table}" WHERE {_ROWID_RANGE_PREDICATE} AND {where}'
        arrow_schema = to_arrow_schema(_storage_schema(schema))

        def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            with self._connect() as connection:
                for range_index in (
                    i for batch in batches for i in batch["id"].to_pylist()
                ):
                    cursor = connection.execute(query, ranges[range_index])
                    while records := cursor.fetchmany(_BATCH_ROWS):
                        yield pa.record_batch(list(zip(*records)), schema=arrow_schema)

        df = spark.range(n_tasks, numPartitions=n_tasks).mapInArrow(
            fetch, _storage_schema(schema)
        )
        return _cast_to_schema(df, schema)

    def _connect(self) -> closing[sqlite3.Connection]:
        return closing(sqlite3.connect(self.path, timeout=_LOCK_WAIT_SECONDS))


def _id_ranges(connection: sqlite3.Connection, table: str) -> list[tuple[int, int]]:
    """Return the [start, end) row ID range of each write task that still has rows in `table`."""
    query = f'SELECT min(rowid) FROM "{table}" WHERE rowid >= ?'
    ranges, end = [], -(2**63)
    while (row_id := connection.execute(query, [end]).fetchone()[0]) is not None:
        end = (row_id // _IDS_PER_TASK + 1) * _IDS_PER_TASK
        ranges.append((end - _IDS_PER_TASK, end))
    return ranges


def _column_definition(column: StructField, text_widths: Mapping[str, int]) -> str:
    name = f'"{column.name}"'
    if width := text_widths.get(column.name):
        return f"{name} VARCHAR({width}) CHECK (length({name}) <= {width})"
    return f"{name} DOUBLE" if column.dataType == DOUBLE else f"{name} TEXT"


def _batch_to_tuples(batch: pa.RecordBatch) -> list[tuple]:
    """Convert an Arrow batch to row tuples, using NumPy for speed.

    NumPy turns null floats into NaN, which SQLite stores as NULL.
    """
    return list(
        zip(
            *(
                column.to_numpy(zero_copy_only=False).tolist()
                for column in batch.columns
            )
        )
    )


def _storage_schema(schema: StructType) -> StructType:
    return build_schema(
        **{f.name: DOUBLE if f.dataType == DOUBLE else TEXT for f in schema}
    )


def _cast_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    return df.withColumns({f.name: df[f.name].cast(f.dataType) for f in schema})
