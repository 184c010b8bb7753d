"""Read and write database tables over JDBC."""

from __future__ import annotations

import itertools
import uuid
from collections.abc import Iterable, Iterator, Mapping
from contextlib import closing, contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from closebook.intervals import Interval
from closebook.schemas import DOUBLE
from closebook.session import materialize

_BATCH_ROWS = 10_000


@dataclass(frozen=True)
class JdbcDatabase:
    """A database defined by its JDBC URL, extra options such as `user`, and a connection limit."""

    url: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    def has_table(self, spark: SparkSession, table: str) -> bool:
        with self._connect(spark) as connection:
            metadata = connection.getMetaData()
            if metadata.storesUpperCaseIdentifiers():
                table = table.upper()
            elif metadata.storesLowerCaseIdentifiers():
                table = table.lower()
            db_schema, _, name = table.rpartition(".")
            result_set = metadata.getTables(
                None, db_schema or connection.getSchema(), name, None
            )
            while result_set.next():
                if result_set.getString("TABLE_NAME") == name:
                    return True
        return False

    def replace_table(
        self, table: str, df: DataFrame, text_widths: Mapping[str, int]
    ) -> None:
        """Drop and recreate `table`, inserting each row of `df` exactly once.

        Rows are loaded into a temporary table first, then swapped in within one transaction. If the
        database supports transactional DDL, the swap is atomic and a failure keeps the old table.
        """
        spark = df.sparkSession
        columns = ", ".join(
            f"{self._quoted(spark, column.name)} {_sql_type(column, text_widths)}"
            for column in df.schema
        )
        with self._work_table(table, df, text_widths) as query:
            drop = [f"DROP TABLE {table}"] if self.has_table(spark, table) else []
            create = f"CREATE TABLE {table} ({columns})"
            insert = f"INSERT INTO {table} {query}"
            self._transaction(spark, *drop, create, insert)

    def replace_range(
        self,
        table: str,
        interval: Interval,
        symbols_df: DataFrame,
        bars_df: DataFrame,
        text_widths: Mapping[str, int],
    ) -> None:
        """Atomically delete the given symbols' raw bars in `interval` and insert `bars_df`."""
        spark = bars_df.sparkSession
        date, ticker, symbol = (
            self._quoted(spark, name) for name in ("date", "ticker", "symbol")
        )
        days = ", ".join(f"'{day}'" for day in interval.days()) or "'never'"
        with (
            self._work_table(table, bars_df, text_widths) as bars_query,
            self._work_table(
                table, symbols_df, {"symbol": text_widths["ticker"]}
            ) as keys_query,
        ):
            # Append a sentinel because some databases ignore trailing spaces in comparisons.
            key_filter = f"{ticker} || '.' IN (SELECT {symbol} || '.' FROM ({keys_query}) chosen)"
            delete = (
                f"DELETE FROM {table} WHERE TRIM({date}) IN ({days}) AND {key_filter}"
            )
            self._transaction(spark, delete, f"INSERT INTO {table} {bars_query}")

    def read_back(self, table: str, df: DataFrame) -> DataFrame:
        """Read the table loaded from `df`, partitioned by quantiles of its first double column."""
        spark = df.sparkSession
        column = next(f.name for f in df.schema if f.dataType == DOUBLE)
        probabilities = [n / self.connections for n in range(1, self.connections)]
        quantiles = sorted(
            set(df.approxQuantile(column, probabilities, relativeError=0.01))
        ) or [0]
        name = self._quoted(spark, column)
        bounds = [f"{quantile:.17e}" for quantile in quantiles]
        predicates = [
            f"{name} IS NULL OR {name} < {bounds[0]}",
            *(
                f"{name} >= {low} AND {name} < {high}"
                for low, high in itertools.pairwise(bounds)
            ),
            f"{name} >= {bounds[-1]}",
        ]
        options = {"fetchsize": str(_BATCH_ROWS), **self.options}
        stored_df = spark.read.jdbc(
            self.url, table, predicates=predicates, properties=options
        )
        return stored_df.to(df.schema)

    def read_interval(
        self,
        spark: SparkSession,
        table: str,
        schema: StructType,
        column: str,
        interval: Interval,
    ) -> DataFrame:
        """Read `interval` in parallel date ranges, pushing the filter down to the database."""
        reader = self._reader(spark).options(
            dbtable=table,
            partitionColumn=column,
            lowerBound=interval.start.isoformat(),
            upperBound=max(interval.start, interval.end).isoformat(),
            numPartitions=self.connections,
        )
        return reader.load().filter(interval.holds(F.col(column))).to(schema)

    def _reader(self, spark: SparkSession) -> DataFrameReader:
        reader = spark.read.format("jdbc").options(url=self.url, fetchsize=_BATCH_ROWS)
        return reader.options(**self.options)

    def _load(self, table: str, df: DataFrame, text_widths: Mapping[str, int]) -> None:
        types = ", ".join(
            f"{name} VARCHAR({width})" for name, width in text_widths.items()
        )
        is_derby = self.url.startswith("jdbc:derby:")
        for i, split_df in enumerate(
            _split_by_null_columns(df, text_widths if is_derby else ())
        ):
            writer = split_df.repartition(self.connections).write
            writer = writer.options(batchsize=_BATCH_ROWS, createTableColumnTypes=types)
            writer.jdbc(
                self.url, table, "append" if i else "overwrite", dict(self.options)
            )

    @contextmanager
    def _work_table(
        self, target_table: str, df: DataFrame, text_widths: Mapping[str, int]
    ) -> Iterator[str]:
        """Load `df` into a uniquely named temporary table and yield a query that selects its rows.

        A task that fails just after committing is retried and inserts duplicates, so each row gets
        a unique ID that lets the query deduplicate them.
        """
        spark = df.sparkSession
        name = f"{target_table}_{uuid.uuid4().hex[:8]}"
        with_id_df = materialize(
            df.withColumn("row_id", F.monotonically_increasing_id())
        )
        columns = ", ".join(self._quoted(spark, column) for column in df.columns)
        try:
            self._load(name, with_id_df, text_widths)
            yield f"SELECT {columns} FROM (SELECT DISTINCT * FROM {name}) once"
        finally:
            if self.has_table(spark, name):
                self._transaction(spark, f"DROP TABLE {name}")

    def _transaction(self, spark: SparkSession, *statements: str) -> None:
        with self._connect(spark) as connection:
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    connection.createStatement().executeUpdate(statement)
                connection.commit()
            finally:
                connection.rollback()

    def _connect(self, spark: SparkSession) -> closing:
        properties = spark._jvm.java.util.Properties()
        properties.putAll(dict(self.options))
        return closing(
            spark._jvm.java.sql.DriverManager.getConnection(self.url, properties)
        )

    def _quoted(self, spark: SparkSession, column: str) -> str:
        dialects = getattr(spark._jvm, "org.apache.spark.sql.jdbc.JdbcDialects")
        return dialects.get(self.url).quoteIdentifier(column)


def _sql_type(column: StructField, text_widths: Mapping[str, int]) -> str:
    if column.name in text_widths:
        return f"VARCHAR({text_widths[column.name]})"
    return (
        "DOUBLE PRECISION"
        if column.dataType == DOUBLE
        else column.dataType.simpleString()
    )


def _split_by_null_columns(df: DataFrame, columns: Iterable[str]) -> list[DataFrame]:
    """Split `df` by which of `columns` are null, dropping the null columns from each split.

    The first split has the full schema. This is needed because Spark sends null strings to Derby
    as CLOBs, which Derby rejects for VARCHAR columns.
    """
    splits = [df]
    for name in columns:
        non_null = [split_df.filter(F.isnotnull(name)) for split_df in splits]
        splits = non_null + [
            split_df.filter(F.isnull(name)).drop(name) for split_df in splits
        ]
    return splits
