"""Per-document token counts for unindexed flat token files delimited by a separator token."""

from __future__ import annotations

from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from closebook.session import materialize, repartition_for_compute

TOKENS_PER_BLOCK = 1 << 21


def list_token_files(spark: SparkSession, path: str) -> DataFrame:
    """List the `path` and `length` of the files in a directory or glob, without reading them."""
    return spark.read.format("binaryFile").load(path).select("path", "length")


def count_tokens(
    files: DataFrame,
    separator: int,
    *,
    id_type: str = "<u2",
    block_tokens: int = TOKENS_PER_BLOCK,
) -> DataFrame:
    """Count tokens per document in `files` (`path`, `length` in bytes), read as dtype `id_type`.

    Returns `path`, `doc_no` (zero-based per file), `start` (token offset), `n_tokens` (excluding
    the separator) and `terminated`, which is false for tokens after a file's last separator.
    Consecutive separators produce an empty document. Empty files and rows with a null are skipped,
    duplicate paths are read once, and trailing bytes too short to form a token id are ignored.

    Files are scanned in blocks, so one large file parallelizes as well as many small ones. A prefix
    scan over per-block document counts and last end offsets then locates the start of each block's
    first document.
    """
    kind = np.dtype(id_type)
    if not 0 <= separator <= np.iinfo(kind).max:
        raise ValueError(f"{separator} is not an id of type {id_type}")

    def scan_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.to_pylist():
                yield _find_document_ends(
                    **block, size=block_tokens, kind=kind, separator=separator
                )

    file_sizes = files.select(
        "path", F.expr(f"length DIV {kind.itemsize} AS total")
    ).dropna()
    file_sizes = (
        file_sizes.filter("total > 0")
        .groupBy("path")
        .agg(F.max("total").alias("total"))
    )
    block_starts = F.expr(f"explode(sequence(0L, total - 1, {block_tokens}L))")
    blocks = repartition_for_compute(
        file_sizes.withColumn("first", block_starts), "path", "first"
    )
    schema = "path string, first long, ends array<long>, n_ends long, last_end long, total long"
    return _merge_block_boundaries(materialize(blocks.mapInArrow(scan_blocks, schema)))


def resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Resolve a path reported by Spark (not URL-encoded) to a PyArrow filesystem and path."""
    return FileSystem.from_uri(
        path if path.startswith("/") else quote(path, safe=":/@")
    )


def _find_document_ends(
    path: str, total: int, first: int, size: int, kind: np.dtype, separator: int
) -> pa.RecordBatch:
    """Find the document end offsets in a block. An unterminated final document ends at EOF."""
    count = min(size, total - first)
    filesystem, file_path = resolve_filesystem(path)
    with filesystem.open_input_file(file_path) as file:
        ids = np.frombuffer(
            file.read_at(count * kind.itemsize, first * kind.itemsize), kind, count
        )
    ends = first + np.flatnonzero(ids == separator)
    if first + count == total and ids[-1] != separator:
        ends = np.append(ends, total)
    return pa.record_batch(
        {
            "path": [path],
            "first": [first],
            "ends": pa.ListArray.from_arrays([0, len(ends)], ends),
            "n_ends": [len(ends)],
            "last_end": [ends.max(initial=-1)],
            "total": [total],
        }
    )


def _merge_block_boundaries(blocks: DataFrame) -> DataFrame:
    preceding_blocks = (
        Window.partitionBy("path")
        .orderBy("first")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_offsets = blocks.select(
        "path",
        "first",
        F.zeroifnull(F.sum("n_ends").over(preceding_blocks)).alias("documents_before"),
        F.coalesce(F.max("last_end").over(preceding_blocks), F.lit(-1)).alias(
            "end_before"
        ),
    )
    previous_end = F.coalesce(F.get("ends", F.col("number") - 1), "end_before")
    return (
        blocks.join(block_offsets, ["path", "first"])
        .select("*", F.posexplode("ends").alias("number", "end"))
        .select(
            "path",
            (F.col("documents_before") + F.col("number")).alias("doc_no"),
            (previous_end + 1).alias("start"),
            (F.col("end") - previous_end - 1).alias("n_tokens"),
            (F.col("end") < F.col("total")).alias("terminated"),
        )
    )
