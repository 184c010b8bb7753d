"""Run a streaming query until all available data has been processed."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame


def process_available_batches(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
) -> None:
    """Call `process_batch` on each available micro-batch, resuming from `checkpoint_dir`.

    Spark does not push column pruning or filters from inside `process_batch` down to the file scan,
    so apply row-level transformations to `stream` instead.
    """
    writer = stream.writeStream.foreachBatch(process_batch).trigger(availableNow=True)
    writer.option("checkpointLocation", checkpoint_dir).start().awaitTermination()
