"""Unsupervised detection of calm and turbulent regimes for each exchange.

Spark aggregates returns to one value per exchange and day. A two-state hidden Markov model is then
fitted to each exchange's series, whose size is bounded by the number of trading days. Regimes are
assumed to persist, so a single outlier day does not trigger a switch. An exchange is labelled calm
throughout if a single-state model fits equally well.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from closebook.functions.prices import clip_return
from closebook.operators.daily import (
    daily_returns,
    history_window,
    read_daily_closes,
    cumulative_window,
    with_exchange,
)
from closebook.schemas import DOUBLE, build_schema
from closebook.sources.inputs import read_input

# Clip daily stress to this range so that a trading halt or bad quote cannot form its own regime.
_STRESS_LIMITS = (0.25, 4.0)
# Ticker count at which a day gets half the maximum weight.
_THIN_DAY_TICKERS = 10
# Moves in the turbulent state must be at least 25% larger than in the calm state.
_MIN_STATE_GAP = np.log(1.25)
_TOLERANCE = 1e-5
# A fit that reaches this limit is treated as non-convergent and fails the job.
_MAX_ITERATIONS = 100_000


def compute_exchange_stress(closes: DataFrame, listings: DataFrame) -> DataFrame:
    """Compute ticker count, mean return, mean absolute return and `stress` per exchange and day.

    Stress is the mean ratio of each ticker's absolute return to its own average absolute return. It
    is about 1 on a typical day, regardless of which tickers trade.
    """
    clipped_return = clip_return(F.col("daily_return"))
    mean_abs_return = F.avg(F.abs(clipped_return)).over(Window.partitionBy("ticker"))
    returns = with_exchange(
        daily_returns(closes).withColumn("usual_move", mean_abs_return), listings
    )
    return returns.groupBy("exchange_code", "report_date").agg(
        F.count("*").alias("tickers"),
        F.avg(clipped_return).alias("mean_return"),
        F.avg(F.abs(clipped_return)).alias("mean_move"),
        F.coalesce(
            F.avg(F.try_divide(F.abs(clipped_return), "usual_move")), F.lit(1)
        ).alias("stress"),
    )


def label_regimes(daily_stress: DataFrame, mean_regime_days: int = 100) -> DataFrame:
    """Add `turbulence_probability`, `regime` and `regime_since` to `compute_exchange_stress` rows.

    `mean_regime_days` is the expected regime duration. Higher values need more evidence to switch.
    """

    def fit_exchange(exchange_pdf: pd.DataFrame) -> pd.DataFrame:
        exchange_pdf = exchange_pdf.sort_values("report_date")
        log_stress = np.log(exchange_pdf.stress.clip(*_STRESS_LIMITS).to_numpy())
        weights = (
            exchange_pdf.tickers / (exchange_pdf.tickers + _THIN_DAY_TICKERS)
        ).to_numpy()
        probs = estimate_turbulence_probabilities(
            log_stress, weights, 1 / mean_regime_days
        )
        return exchange_pdf.assign(turbulence_probability=probs)

    schema = build_schema(daily_stress.schema, turbulence_probability=DOUBLE)
    regime = F.when(F.col("turbulence_probability") > 0.5, "turbulent").otherwise(
        "calm"
    )
    is_same_regime = F.col("regime") == F.lag("regime").over(
        history_window("exchange_code")
    )
    return (
        daily_stress.groupBy("exchange_code")
        .applyInPandas(fit_exchange, schema)
        .withColumn("regime", regime)
        .withColumn(
            "regime_since", F.when(is_same_regime, None).otherwise(F.col("report_date"))
        )
        .withColumn(
            "regime_since",
            F.max("regime_since").over(cumulative_window("exchange_code")),
        )
    )


def market_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every trading day of every exchange as 'calm' or 'turbulent'.

    A large move is less significant on a turbulent day than on a calm one. The labels are
    retrospective and are not forecasts, because each one also depends on later days.
    """
    listings = read_input(spark, data_dir, "listings")
    return label_regimes(
        compute_exchange_stress(read_daily_closes(spark, data_dir), listings)
    )


def estimate_turbulence_probabilities(
    log_stress: np.ndarray, weights: np.ndarray, switch_prob: float
) -> np.ndarray:
    """Estimate each day's probability of the higher-mean state by expectation-maximisation.

    The two states have separate means and a shared variance, divided by each day's weight. Returns
    all zeros unless the states are well separated and the Bayesian information criterion favours
    them over a single state.
    """
    # Cap one day's log-likelihood ratio at the cost of one transition, so it cannot justify two.
    max_log_ratio = -np.log(switch_prob)
    all_calm = np.zeros(len(log_stress))
    probs = (log_stress > log_stress.mean()).astype(float)
    for _ in range(_MAX_ITERATIONS):
        if np.ptp(probs) == 0:
            return all_calm
        calm_mean, turbulent_mean = (
            np.average(log_stress, weights=weights * p) for p in (1 - probs, probs)
        )
        calm_sq_err, turbulent_sq_err = (
            weights * (log_stress - mean) ** 2 for mean in (calm_mean, turbulent_mean)
        )
        variance = np.mean((1 - probs) * calm_sq_err + probs * turbulent_sq_err) + 1e-12
        log_ratios = (calm_sq_err - turbulent_sq_err) / (2 * variance)
        likelihood_ratios = np.exp(np.clip(log_ratios, -max_log_ratio, max_log_ratio))
        forward_odds = _prior_odds(likelihood_ratios, switch_prob)
        odds = (
            forward_odds
            * likelihood_ratios
            * _prior_odds(likelihood_ratios[::-1], switch_prob)[::-1]
        )
        previous_probs, probs = probs, odds / (1 + odds)
        if np.abs(probs - previous_probs).max() <= _TOLERANCE:
            break
    else:
        raise ArithmeticError("the regimes do not settle")

    two_state_loglik = np.logaddexp(0, np.log(forward_odds) + log_ratios) - np.log1p(
        forward_odds
    )
    two_state_loglik -= (calm_sq_err / variance + np.log(variance)) / 2
    one_state_variance = np.mean(
        weights * (log_stress - np.average(log_stress, weights=weights)) ** 2
    )
    loglik_gain = np.sum(two_state_loglik + (1 + np.log(one_state_variance)) / 2)
    return (
        probs
        if loglik_gain > np.log(len(log_stress))
        and turbulent_mean - calm_mean >= _MIN_STATE_GAP
        else all_calm
    )


def _prior_odds(likelihood_ratios: np.ndarray, switch_prob: float) -> np.ndarray:
    """Compute each day's prior odds of turbulence from the likelihood ratios of preceding days."""
    stay_prob, odds = 1 - switch_prob, [1.0]
    for ratio in likelihood_ratios[:-1].tolist():
        posterior = odds[-1] * ratio
        odds.append(
            (posterior * stay_prob + switch_prob)
            / (posterior * switch_prob + stay_prob)
        )
    return np.array(odds)
