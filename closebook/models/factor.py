"""The dominant common factor in all tickers' returns.

With the return profiles as rows of X, the loadings are the leading eigenvector of the
ticker-by-ticker matrix XX'. The smaller day-by-day matrix X'X has the same non-zero eigenvalues.
Its leading eigenvector is the factor's daily series, and multiplying X by it gives the loadings.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.operators.daily import read_daily_closes
from closebook.operators.series import as_matrix, day_axis, return_profiles
from closebook.session import materialize

# Number of vectors broadcast to the executors per pass. Each has one element per day.
VECTORS_PER_PASS = 256

_TOLERANCE = 1e-11
_MATRIX_ROW_SCHEMA = "row long, cells array<double>"


def compute_factor_loadings(
    profiles: DataFrame, vectors_per_pass: int = VECTORS_PER_PASS
) -> DataFrame:
    """Compute each ticker's `loading` and the factor's explained variance ratio."""
    profiles = materialize(profiles)
    axis = day_axis(profiles)
    if not len(axis):
        return profiles.selectExpr("ticker", "0D AS loading", "0D AS explained_share")
    eigenvalue, factor = _leading_eigenpair(profiles, axis, vectors_per_pass)
    weights = factor / np.sqrt(eigenvalue)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            loading = as_matrix(batch, axis) @ weights
            yield pa.record_batch({"ticker": batch["ticker"], "loading": loading})

    loadings = profiles.mapInArrow(project, "ticker string, loading double")
    loading_sum, num_tickers = loadings.agg(F.sum("loading"), F.count("*")).first()
    return loadings.withColumns(
        {
            "loading": F.col("loading") * (-1 if loading_sum < 0 else 1),
            "explained_share": F.lit(eigenvalue / num_tickers),
        }
    )


def market_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the market factor and return each ticker's loading on it.

    The factor is the first principal component of the return profiles. The loading vector has unit
    norm, and `explained_share` is its explained variance ratio.
    """
    return compute_factor_loadings(return_profiles(read_daily_closes(spark, data_dir)))


def _leading_eigenpair(
    profiles: DataFrame, axis: np.ndarray, block_size: int
) -> tuple[float, np.ndarray]:
    """Compute the largest eigenvalue of X'X and its eigenvector by block Krylov iteration.

    Each pass extends the basis with X'X times the latest block, until the residual is within
    tolerance. In the worst case, this continues until the basis spans all days.
    """
    basis = products = np.empty((len(axis), 0))
    block = np.random.default_rng(0).standard_normal((len(axis), block_size))
    while basis.shape[1] < len(axis):
        orthonormal_block = np.linalg.qr(np.hstack([basis, block])).Q[
            :, basis.shape[1] :
        ]
        block = _multiply_gram_matrix(profiles, axis, orthonormal_block)
        basis = np.hstack([basis, orthonormal_block])
        products = np.hstack([products, block])
        eigenvalues, coefficients = np.linalg.eigh(basis.T @ products)
        eigenvalue = float(eigenvalues[-1])
        eigenvector = basis @ coefficients[:, -1]
        if (
            np.linalg.norm(products @ coefficients[:, -1] / eigenvalue - eigenvector)
            <= _TOLERANCE
        ):
            return eigenvalue, eigenvector
    raise ArithmeticError(
        "the leading factor cannot be computed to the required accuracy"
    )


def _multiply_gram_matrix(
    profiles: DataFrame, axis: np.ndarray, basis: np.ndarray
) -> np.ndarray:
    """Multiply X'X by `basis`, computing a partial product per partition and summing by row."""
    broadcast_basis = profiles.sparkSession.sparkContext.broadcast(basis)
    shape = basis.shape

    def multiply_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        product = np.zeros(shape)
        for batch in batches:
            vectors = as_matrix(batch, axis)
            product += vectors.T @ (vectors @ broadcast_basis.value)
        yield _to_row_batch(product)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _to_row_batch(_sum_row_batches(batches, shape))

    partial_products = profiles.mapInArrow(multiply_partition, _MATRIX_ROW_SCHEMA)
    rows = (
        partial_products.repartition("row")
        .mapInArrow(sum_partition, _MATRIX_ROW_SCHEMA)
        .toArrow()
    )
    broadcast_basis.unpersist()
    return _sum_row_batches(rows.to_batches(), shape)


def _to_row_batch(matrix: np.ndarray) -> pa.RecordBatch:
    """Convert the non-zero rows of a matrix, with their indices, to a record batch."""
    row_indices = np.flatnonzero(matrix.any(axis=1))
    cells = pa.array(list(matrix[row_indices]), pa.list_(pa.float64()))
    return pa.record_batch({"row": row_indices, "cells": cells})


def _sum_row_batches(
    batches: Iterable[pa.RecordBatch], shape: tuple[int, int]
) -> np.ndarray:
    total = np.zeros(shape)
    for batch in batches:
        cells = batch["cells"].flatten().to_numpy().reshape(-1, shape[1])
        np.add.at(total, batch["row"].to_numpy(), cells)
    return total
