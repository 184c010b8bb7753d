import math

import numpy as np
import pytest

from closebook.models.anomalies import bar_anomaly_scores
from closebook.models.behaviour import BEHAVIOUR_FEATURES, behaviour_clusters
from closebook.models.factor import compute_factor_loadings, market_factor
from closebook.models.regimes import market_regimes, estimate_turbulence_probabilities
from closebook.operators.daily import read_daily_closes
from closebook.operators.series import return_profiles
from closebook.schemas import PRICE_FIELDS
from closebook.specs import load_sql
from tests.support.comparison import assert_same_rows, run_sql
from tests.support.markets import profile_matrix, make_sector_market
from tests.support.rows import (
    make_bar,
    make_history_from_returns,
    make_feed_bar,
    make_history,
    values,
    weekdays,
)


def within_cluster_sse(points, labels):
    clusters = (points[labels == label] for label in set(labels))
    return sum(((cluster - cluster.mean(axis=0)) ** 2).sum() for cluster in clusters)


def best_kmeans_cost(points, num_restarts=200):
    rng = np.random.default_rng(0)
    costs = []
    for _ in range(num_restarts):
        centroids = rng.choice(points, 5, replace=False)
        for _ in range(20):
            labels = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
            centroids = np.array(
                [points[labels == label].mean(axis=0) for label in set(labels)]
            )
        costs.append(within_cluster_sse(points, labels))
    return min(costs)


def assert_leading_factor(result, data_dir):
    profiles = profile_matrix(data_dir)
    eigenvalues, eigenvectors = np.linalg.eigh(profiles @ profiles.T)
    leading_eigenvector = eigenvectors[:, -1] * np.sign(eigenvectors[:, -1].sum())
    actual = result.toPandas().sort_values("ticker")
    assert actual.ticker.tolist() == profiles.index.tolist()
    np.testing.assert_allclose(actual.loading, leading_eigenvector, atol=1e-8)
    np.testing.assert_allclose(actual.explained_share, eigenvalues[-1] / len(profiles))


@pytest.mark.parametrize("data", ["market_dir", "awkward_dir"])
def test_loadings_match_leading_eigenvector(spark, request, data):
    data_dir = request.getfixturevalue(data)
    assert_leading_factor(market_factor(spark, data_dir), data_dir)


def test_loadings_converge_with_few_vectors_per_pass(spark, inputs):
    inputs.land(raw_bars=make_sector_market(sectors=2, members=25))
    profiles = return_profiles(read_daily_closes(spark, inputs.dir))
    assert_leading_factor(
        compute_factor_loadings(profiles, vectors_per_pass=20), inputs.dir
    )


@pytest.mark.parametrize("data", ["market_dir", "awkward_dir"])
def test_behaviour_cluster_sse_is_close_to_best_kmeans_restart(spark, request, data):
    data_dir = request.getfixturevalue(data)
    result = behaviour_clusters(spark, data_dir)
    assert_same_rows(
        result.drop("cluster_no"), run_sql(load_sql("ticker_traits"), data_dir)
    )

    actual = result.toPandas()
    features = actual[list(BEHAVIOUR_FEATURES)].to_numpy()
    scaled_features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(actual.cluster_no) == set(range(5))
    assert within_cluster_sse(
        scaled_features, actual.cluster_no
    ) <= 1.05 * best_kmeans_cost(scaled_features)


def test_high_volatility_period_forms_one_turbulent_regime_per_exchange(spark, inputs):
    rng = np.random.default_rng(3)
    volatile_periods = {"EAST": range(40, 70), "WEST": range(100, 130)}
    for exchange, period in volatile_periods.items():
        base_volatility = 0.003 if exchange == "EAST" else 0.012
        volatilities = [
            4 * base_volatility if day in period else base_volatility
            for day in range(1, 161)
        ]
        for n in range(8):
            bars = make_history_from_returns(
                f"{exchange}{n}", rng.normal(0, volatilities)
            )
            listing = {"symbol": f"{exchange}{n}", "exchange_code": exchange}
            inputs.land(
                raw_bars=[*bars, bars[5], make_bar(f"{exchange}{n}", None, 1)],
                listings=[listing],
            )

    days = weekdays(161, "2023-01-02")
    labelled = market_regimes(spark, inputs.dir).collect()
    is_correct = [
        (row.regime == "turbulent")
        == (days.index(row.report_date) in volatile_periods[row.exchange_code])
        for row in labelled
    ]
    assert len(labelled) == 320
    assert np.mean(is_correct) > 0.98
    assert len({(row.exchange_code, row.regime_since) for row in labelled}) == 6


def test_regime_detection_outperforms_daily_threshold_on_noisy_data():
    true_states = np.repeat([0, 1, 0, 1, 0], 80)
    observations = true_states + np.random.default_rng(5).normal(
        0, 0.8, len(true_states)
    )
    assert np.mean((observations > 0.5) == true_states) < 0.8
    assert (
        np.mean(
            (estimate_turbulence_probabilities(observations, np.ones(400), 0.01) > 0.5)
            == true_states
        )
        > 0.95
    )


@pytest.mark.parametrize("tickers", [1, 8, 200])
def test_constant_variance_noise_has_zero_turbulence_probability(tickers):
    for seed in range(20):
        abs_returns = np.abs(np.random.default_rng(seed).normal(size=(300, tickers)))
        observations = np.log(
            (abs_returns / abs_returns.mean(axis=0)).mean(axis=1).clip(0.25, 4)
        )
        assert (
            estimate_turbulence_probabilities(observations, np.ones(300), 0.01).max()
            == 0
        )


def test_exchange_with_constant_prices_is_labelled_calm(spark, inputs):
    inputs.land(raw_bars=make_history("FLAT", [5] * 10))
    assert values(market_regimes(spark, inputs.dir), "regime") == ["calm"] * 9


def test_does_not_flag_typical_penny_stock_volatility(run, inputs):
    closes = (0.01 * np.exp(np.random.default_rng(6).normal(0, 0.15, 260))).tolist()
    feed = [
        make_feed_bar("PENNY", day, close, 1)
        for day, close in zip(weekdays(60), closes[200:])
    ]
    inputs.land(
        raw_bars=make_history("PENNY", closes[:200], "2023-01-02"), vendor_bars=feed
    )
    assert run(bar_anomaly_scores).where("is_anomaly").isEmpty()


def test_flags_injected_vendor_errors_but_not_valid_bars(run, inputs):
    rng = np.random.default_rng(4)
    stored_bars = make_history_from_returns("A", rng.normal(0, 0.015, 200))
    closes = (
        stored_bars[-1]["close"] * np.cumprod(1 + rng.normal(0, 0.015, 60))
    ).tolist()
    # These vendor errors are synthetic.
    errors = {
        10: ("price_jump", dict.fromkeys(PRICE_FIELDS, closes[10] * 100)),
        20: ("day_range", {"high": closes[20] * 10}),
        30: ("volume_jump", {"volume": 10**9}),
        40: ("missing_number", {"close": math.nan}),
        50: ("bad_range", {"low": closes[50] + 1}),
    }
    days = weekdays(60)
    feed = [
        {
            **make_feed_bar(symbol, days[n], close, load_id),
            **errors.get(n, (None, {}))[1],
        }
        for load_id, symbol in enumerate(["A", "UNSEEN"])
        for n, close in enumerate(closes)
    ]
    inputs.land(raw_bars=stored_bars, vendor_bars=feed + feed[:3])

    scores = run(bar_anomaly_scores)
    assert sum(values(scores, "copies")) == len(feed) + 3
    assert values(scores.where("is_anomaly"), "symbol", "report_date", "reason") == [
        (symbol, days[n], reason)
        for symbol in ("A", "UNSEEN")
        for n, (reason, _) in errors.items()
    ]


def test_flags_isolated_and_consecutive_price_errors_but_not_declared_splits(
    run, inputs
):
    days = weekdays(12, "2024-02-12")
    # The 100x prices in the feed and in the last stored bar of C are synthetic errors.
    stored_closes = {"A": [50] * 30, "B": [50] * 30, "C": [50] * 29 + [5000]}
    inputs.land(
        raw_bars=[
            row
            for ticker, closes in stored_closes.items()
            for row in make_history(ticker, closes)
        ],
        vendor_bars=[
            make_feed_bar("A", days[0], 5000, load_id=1),
            *(make_feed_bar("A", day, 5000, load_id=2) for day in days[:2]),
            make_feed_bar("A", days[2], 51, load_id=2),
            *(
                make_feed_bar("NEW", day, 5000 if day in days[5:7] else 50, load_id=3)
                for day in days
            ),
            make_feed_bar("B", days[0], 5, load_id=4, stock_splits=10.0),
            make_feed_bar("B", days[1], 5, load_id=5),
            make_feed_bar("C", days[0], 50, load_id=6),
        ],
    )
    assert values(run(bar_anomaly_scores).where("is_anomaly"), "load_id", "close") == [
        (load_id, 5000) for load_id in (1, 2, 2, 3, 3)
    ]
