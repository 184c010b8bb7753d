"""Store and look up raw history by symbol."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebook.functions.symbols import source_name
from closebook.joins import skew_join
from closebook.schemas import RAW_BARS
from closebook.sources.warehouse import Warehouse


class SymbolSources:
    """Raw history exposed as one named source per symbol, with case-insensitive ticker matching.

    The table is bucketed and sorted by source name, so reading one source scans little other data.
    This also avoids the small files that partitioning by symbol would create.
    """

    def __init__(self, warehouse: Warehouse) -> None:
        self._table = warehouse.hashed("symbol_sources", "source_name")

    def store(self, raw_dfs: Iterable[DataFrame]) -> None:
        """Overwrite all sources with the union of `raw_dfs`. Each may contain any symbols."""
        raw_df = reduce(DataFrame.unionByName, raw_dfs)
        name_col = source_name(F.col("ticker")).alias("source_name")
        self._table.replace(raw_df.select(name_col, *RAW_BARS.names))

    def source(self, symbol: str) -> DataFrame:
        """Return the source rows for `symbol`, matched case-insensitively."""
        return self._table.find(source_name(F.trim(F.lit(symbol))))

    def combine(self, symbols_df: DataFrame) -> DataFrame:
        """Return all source rows for the given symbols, including each source only once."""
        names_df = self._names(symbols_df)
        stored_df = self._table.read(self._table.partitions_of(names_df))
        return skew_join(stored_df, names_df, ["source_name"], "left_semi")

    def unresolved(self, symbols_df: DataFrame) -> DataFrame:
        """Return the symbols that have no matching source."""
        stored_df = self._table.read().select("source_name").distinct()
        return self._names(symbols_df).join(stored_df, "source_name", "left_anti")

    @staticmethod
    def _names(symbols_df: DataFrame) -> DataFrame:
        grouped = symbols_df.dropna(subset="symbol").groupBy(
            source_name(F.trim("symbol")).alias("source_name")
        )
        return grouped.agg(F.min("symbol").alias("symbol"))
