"""Next-day return and direction models based on the closing metrics."""

from __future__ import annotations

import math
from collections.abc import Iterator
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.defaults import LONG_WINDOW, SHORT_WINDOW, TEST_START
from closebook.functions.prices import clip_return, relative_change
from closebook.models.store import LinearModel, save_model
from closebook.operators.daily import (
    history_window,
    read_daily_closes,
    with_trailing_closes,
)
from closebook.session import materialize
from closebook.sources.warehouse import Warehouse

FEATURES = ("over_previous", "over_short_mean", "over_long_mean")
DIRECTION_MODEL = "direction"

_COEFFICIENT_NAMES = (
    "intercept",
    "slope_previous",
    f"slope_{SHORT_WINDOW}",
    f"slope_{LONG_WINDOW}",
)
_TERMS = ("1D", *FEATURES, "target")
_MAX_LOG_ODDS = 20.0


def build_daily_features(closes: DataFrame) -> DataFrame:
    """Build `FEATURES` and the `target` return on `next_date` for days with a full long window.

    `target` and `next_date` are null on a ticker's latest day, so it can only be used for scoring.
    """
    window = history_window()
    lag_lead_cols = {
        "previous_cents": F.lag("cents").over(window),
        "next_cents": F.lead("cents").over(window),
        "next_date": F.lead("report_date").over(window),
    }
    df = with_trailing_closes(
        closes.withColumns(lag_lead_cols), SHORT_WINDOW, LONG_WINDOW
    )
    cents = F.col("cents")
    base_prices = [
        "previous_cents",
        *(f"total_{size} / {size}" for size in (SHORT_WINDOW, LONG_WINDOW)),
    ]
    features = (
        clip_return(relative_change(cents, F.expr(base))) for base in base_prices
    )
    return df.filter(f"rows_{LONG_WINDOW} = {LONG_WINDOW}").select(
        "ticker",
        "report_date",
        *(feature.alias(name) for name, feature in zip(FEATURES, features)),
        clip_return(relative_change(F.col("next_cents"), cents)).alias("target"),
        "next_date",
    )


def build_labelled_examples(closes: DataFrame, test_start: date) -> DataFrame:
    """Return days with a known target. `is_training` flags targets known before `test_start`."""
    examples = build_daily_features(closes).filter("next_date IS NOT NULL")
    return examples.withColumn("is_training", F.col("next_date") < test_start).drop(
        "next_date"
    )


def fit_ticker_regressions(
    examples: DataFrame, l2_penalty: float = 0.001, min_train_rows: int = 60
) -> DataFrame:
    """Fit a ridge regression for each ticker and evaluate it on the ticker's test examples.

    Both the coefficients and the error are derived from Gram matrices. Spark aggregates those, and
    the small linear systems for a whole batch of tickers are then solved in one vectorised call.
    """

    def solve_ridge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ridge = np.diag([0.0] + [l2_penalty] * len(FEATURES))
        for batch in batches:
            train = _to_matrices(batch["train"])
            test = _to_matrices(batch["test"])
            weights = np.linalg.solve(train[:, :-1, :-1] + ridge, train[:, :-1, -1:])[
                :, :, 0
            ]
            residual_coefs = np.column_stack([weights, -np.ones(len(weights))])
            yield pa.record_batch(
                {
                    "ticker": batch["ticker"],
                    "train_count": train[:, 0, 0].astype(np.int64),
                    "test_count": test[:, 0, 0].astype(np.int64),
                    **dict(zip(_COEFFICIENT_NAMES, weights.T)),
                    "squared_error": np.einsum(
                        "ti,tij,tj->t", residual_coefs, test, residual_coefs
                    ).clip(min=0),
                }
            )

    gram_matrices = examples.groupBy("ticker").agg(
        _gram_matrix("is_training").alias("train"),
        _gram_matrix("NOT is_training").alias("test"),
    )
    double_fields = ", ".join(
        f"{name} double" for name in (*_COEFFICIENT_NAMES, "squared_error")
    )
    results = gram_matrices.filter(f"train[0] >= {min_train_rows}").mapInArrow(
        solve_ridge,
        f"ticker string, train_count long, test_count long, {double_fields}",
    )
    rmse = F.sqrt(F.try_divide("squared_error", "test_count"))
    return results.withColumn("test_rmse", rmse).drop("squared_error")


def next_return_regression(
    spark: SparkSession, data_dir: str, *, test_start: date = TEST_START
) -> DataFrame:
    """Fit a next-day return model per ticker and evaluate it out of sample.

    Tests whether the closing metrics have predictive power. For each ticker with at least 60
    training days, returns the ridge coefficients for `FEATURES` and the RMSE from `test_start` on.
    """
    return fit_ticker_regressions(
        build_labelled_examples(read_daily_closes(spark, data_dir), test_start)
    )


def fit_direction(train_df: DataFrame) -> LinearModel:
    """Fit a logistic regression across all tickers for the log odds of a higher next close.

    Unless both classes are present, falls back to an intercept-only model from smoothed counts.
    """
    num_positive, num_examples = train_df.agg(
        F.expr("count_if(target > 0)"), F.count("*")
    ).first()
    if num_positive in (0, num_examples):
        return LinearModel(
            math.log((num_positive + 1) / (num_examples - num_positive + 1)), {}
        )
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(
        train_df
    )
    model = LogisticRegression().fit(
        vectors.selectExpr("features", "double(target > 0) AS label")
    )
    return LinearModel(
        model.intercept, dict(zip(FEATURES, model.coefficients.toArray().tolist()))
    )


def score_direction(model: LinearModel, days: DataFrame) -> DataFrame:
    """Add `up_probability`, strictly between 0 and 1, to the output of `build_daily_features`."""
    log_odds = F.least(
        F.greatest(model.value(), F.lit(-_MAX_LOG_ODDS)), F.lit(_MAX_LOG_ODDS)
    )
    return days.withColumn("up_probability", 1 / (1 + F.exp(-log_odds)))


def direction_classifier(
    spark: SparkSession,
    data_dir: str,
    *,
    test_start: date = TEST_START,
    root: str | None = None,
) -> DataFrame:
    """Train and save the direction model; return the probability of a rise for each test day.

    One model covers all tickers. It is trained only on targets known before `test_start`, so
    `up_probability` can be evaluated against `went_up` without leakage. To score new days, pass the
    saved model and the output of `build_daily_features` to `score_direction`.
    """
    examples = materialize(
        build_labelled_examples(read_daily_closes(spark, data_dir), test_start)
    )
    model = fit_direction(examples.filter("is_training"))
    save_model(Warehouse(spark, root), DIRECTION_MODEL, model)
    scored = score_direction(model, examples.filter("NOT is_training"))
    return scored.selectExpr(
        "ticker", "report_date", "target > 0 AS went_up", "up_probability"
    )


def _gram_matrix(condition: str) -> Column:
    """Aggregate the flattened Gram matrix of `_TERMS`. Spark computes identical sums only once."""
    products = (
        " * ".join(sorted((left, right))) for left in _TERMS for right in _TERMS
    )
    return F.array(
        *(F.expr(f"sum(if({condition}, {product}, 0))") for product in products)
    )


def _to_matrices(flattened: pa.ListArray) -> np.ndarray:
    return flattened.flatten().to_numpy().reshape(-1, len(_TERMS), len(_TERMS))
