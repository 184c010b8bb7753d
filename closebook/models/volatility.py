"""Forecasts of each ticker's mean absolute daily return over the next month."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.defaults import LONG_WINDOW, SHORT_WINDOW, TEST_START
from closebook.functions.prices import clip_return
from closebook.models.store import LinearModel, save_model
from closebook.operators.daily import history_window, read_daily_closes, with_returns
from closebook.session import materialize
from closebook.sources.warehouse import Warehouse

VOLATILITY_MODEL = "volatility"


def move_examples(closes: DataFrame, horizon: int = SHORT_WINDOW) -> DataFrame:
    """Compute the mean absolute return over the last and next `horizon` days, per ticker and day.

    `known_on` is the last day of the `future_move` window. Both are null near the end of a history.
    """
    window = history_window()
    returns = with_returns(closes).withColumn(
        "move", F.abs(clip_return(F.col("daily_return")))
    )
    examples = returns.withColumn(
        "recent_move", F.avg("move").over(window.rowsBetween(1 - horizon, 0))
    )
    examples = examples.select(
        "ticker",
        "report_date",
        "recent_move",
        F.lead("recent_move", horizon).over(window).alias("future_move"),
        F.lead("report_date", horizon).over(window).alias("known_on"),
        F.row_number().over(window).alias("position"),
    )
    return examples.filter(F.col("position") > LONG_WINDOW).drop("position")


def fit_volatility(train_df: DataFrame) -> LinearModel:
    """Fit a least-squares regression across all tickers to capture mean reversion in volatility.

    With no training data, falls back to using `recent_move` as the forecast.
    """
    slope, intercept, target_mean = train_df.agg(
        F.regr_slope("future_move", "recent_move"),
        F.regr_intercept("future_move", "recent_move"),
        F.avg("future_move"),
    ).first()
    if target_mean is None:
        return LinearModel(0.0, {"recent_move": 1.0})
    return (
        LinearModel(target_mean, {})
        if slope is None
        else LinearModel(intercept, {"recent_move": slope})
    )


def score_volatility(model: LinearModel, days: DataFrame) -> DataFrame:
    """Add a non-negative `forecast` to the output of `move_examples`."""
    return days.withColumn("forecast", F.greatest(model.value(), F.lit(0)))


def volatility_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    test_start: date = TEST_START,
    root: str | None = None,
) -> DataFrame:
    """Train and save the model; return the forecast and actual value for each test day.

    The model predicts the mean absolute return of the next 21 trading days from that of the last
    21, and is trained only on targets known before `test_start`. To score new days, pass the saved
    model and the output of `move_examples` to `score_volatility`.
    """
    examples = move_examples(read_daily_closes(spark, data_dir))
    examples = materialize(examples.filter("known_on IS NOT NULL"))
    model = fit_volatility(examples.filter(F.col("known_on") < test_start))
    save_model(Warehouse(spark, root), VOLATILITY_MODEL, model)
    test_df = examples.filter(F.col("report_date") >= test_start).drop("known_on")
    return score_volatility(model, test_df)
