"""Recurrences over each ticker's history, where a value depends on the previous result.

Window functions cannot express these. Each clean daily history is collected into one row, whose
size is bounded by the number of calendar days. A task then evaluates the recurrence one day at a
time, vectorized across thousands of histories.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Columns = Mapping[str, np.ndarray]
Steps = list[np.ndarray]
Recurrence = Callable[[Columns, Steps], Columns]


def run_recurrence(
    daily_df: DataFrame, recurrence: Recurrence, result_schema: str
) -> DataFrame:
    """Apply `recurrence` and return `ticker, report_date` and the `result_schema` columns per row.

    `daily_df` must have one row per ticker and day, and no nulls. `recurrence(columns, steps)`
    receives complete histories concatenated, each in date order. `steps[n]` holds the index of the
    n-th row of every history that has one, so `steps[n] - 1` indexes the preceding rows.
    """
    fields = ["report_date", *daily_df.drop("ticker", "report_date").columns]
    history = F.sort_array(F.collect_list(F.struct(*fields)))
    histories_df = daily_df.groupBy("ticker").agg(history.alias("history"))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch["history"].flatten()
            lengths = batch["history"].value_lengths().to_numpy()
            offsets = np.cumsum(lengths) - lengths
            steps = [offsets[lengths > n] + n for n in range(lengths.max(initial=0))]
            columns = {
                name: rows.field(name).to_numpy(zero_copy_only=False) for name in fields
            }
            tickers = batch["ticker"].take(np.repeat(np.arange(len(lengths)), lengths))
            key_columns = {"ticker": tickers, "report_date": rows.field("report_date")}
            yield pa.record_batch({**key_columns, **recurrence(columns, steps)})

    return histories_df.mapInArrow(
        process_batches, f"ticker string, report_date date, {result_schema}"
    )
