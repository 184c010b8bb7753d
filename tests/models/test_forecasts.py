import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from closebook.defaults import TEST_START
from closebook.models.next_day import (
    DIRECTION_MODEL,
    FEATURES,
    build_daily_features,
    direction_classifier,
    next_return_regression,
    score_direction,
)
from closebook.models.store import load_model
from closebook.models.volatility import (
    VOLATILITY_MODEL,
    move_examples,
    score_volatility,
    volatility_forecast,
)
from closebook.operators.daily import read_daily_closes
from closebook.specs import load_sql
from tests.support.comparison import run_sql
from tests.support.rows import make_history_from_returns, values, weekdays

KEY = ["ticker", "report_date"]


def load_examples(query_name, data_dir):
    return (
        run_sql(load_sql(query_name), data_dir)
        .to_pandas()
        .sort_values(KEY, ignore_index=True)
    )


def design_matrix(examples):
    return np.column_stack([np.ones(len(examples)), examples[list(FEATURES)]])


def log_loss(labels, probabilities):
    return -np.mean(np.log(np.where(labels, probabilities, 1 - probabilities)))


@pytest.mark.parametrize("data", ["market_dir", "awkward_dir"])
def test_per_ticker_regression_matches_numpy_ridge_fit(spark, request, data):
    data_dir = request.getfixturevalue(data)
    expected = {}
    for ticker, rows in load_examples("next_day_examples", data_dir).groupby("ticker"):
        train = rows[rows.is_training]
        test = rows[~rows.is_training]
        if len(train) >= 60:
            ridge_design = np.vstack(
                [design_matrix(train), math.sqrt(0.001) * np.eye(4)[1:]]
            )
            weights = np.linalg.lstsq(ridge_design, [*train.target, 0, 0, 0])[0]
            residuals = design_matrix(test) @ weights - test.target
            rmse = math.sqrt(np.mean(residuals**2)) if len(test) else None
            expected[ticker] = pytest.approx(
                (len(train), len(test), *weights, rmse), abs=1e-9
            )
    fits = next_return_regression(spark, data_dir).collect()
    assert {row.ticker: row[1:] for row in fits} == expected


@pytest.mark.parametrize("data", ["market_dir", "awkward_dir"])
def test_direction_log_loss_is_no_worse_than_logistic_baseline(spark, request, data):
    data_dir = request.getfixturevalue(data)
    examples = load_examples("next_day_examples", data_dir)
    train = examples[examples.is_training]
    test = examples[~examples.is_training]
    x_train = design_matrix(train)
    weights = np.zeros(4)
    for _ in range(20):
        probabilities = 1 / (1 + np.exp(-x_train @ weights))
        hessian = (x_train.T * probabilities * (1 - probabilities)) @ x_train
        weights += np.linalg.solve(
            hessian, x_train.T @ ((train.target > 0) - probabilities)
        )
    baseline_loss = log_loss(
        test.target > 0, 1 / (1 + np.exp(-design_matrix(test) @ weights))
    )

    scored = direction_classifier(spark, data_dir).toPandas().sort_values(KEY)
    assert scored[KEY].values.tolist() == test[KEY].values.tolist()
    assert scored.went_up.tolist() == (test.target > 0).tolist()
    assert scored.up_probability.between(0, 1, inclusive="neither").all()
    assert log_loss(scored.went_up, scored.up_probability) <= baseline_loss + 1e-4


@pytest.mark.parametrize("data", ["market_dir", "awkward_dir"])
def test_volatility_mse_is_no_worse_than_least_squares_baseline(spark, request, data):
    data_dir = request.getfixturevalue(data)
    examples = load_examples("move_examples", data_dir)
    train = examples[examples.known_on < TEST_START]
    test = examples[examples.report_date >= TEST_START]
    baseline = np.polyval(
        np.polyfit(train.recent_move, train.future_move, 1), test.recent_move
    )

    scored = volatility_forecast(spark, data_dir).toPandas().sort_values(KEY)
    move_columns = ["recent_move", "future_move"]
    assert scored[KEY].values.tolist() == test[KEY].values.tolist()
    np.testing.assert_allclose(scored[move_columns], test[move_columns], atol=1e-12)
    assert (scored.forecast >= 0).all()
    mse = np.mean((scored.forecast - scored.future_move) ** 2)
    assert mse <= 1.001 * np.mean((baseline - test.future_move) ** 2)


@pytest.mark.parametrize(
    "job, name, features, score",
    [
        (direction_classifier, DIRECTION_MODEL, build_daily_features, score_direction),
        (volatility_forecast, VOLATILITY_MODEL, move_examples, score_volatility),
    ],
)
def test_saved_model_is_not_fit_on_test_period_and_scores_latest_date(
    spark, run, inputs, warehouse, job, name, features, score
):
    rng = np.random.default_rng(2)
    inputs.land(raw_bars=make_history_from_returns("A", rng.normal(0, 0.02, 259)))
    run(job)
    model = load_model(warehouse, name)

    inputs.land(
        raw_bars=make_history_from_returns(
            "A", rng.normal(0, 0.1, 60), start="2024-01-01"
        )
    )
    run(job)
    assert load_model(warehouse, name).slopes == pytest.approx(model.slopes)
    scored = score(model, features(read_daily_closes(spark, inputs.dir)))
    latest_row = scored.orderBy(F.desc("report_date")).first()
    assert latest_row.report_date == weekdays(61)[-1]
    assert 0 <= latest_row[-1] < 1


def test_all_positive_returns_give_up_probability_just_below_one(run, inputs):
    inputs.land(raw_bars=make_history_from_returns("A", np.full(280, 0.01)))
    assert all(
        0.99 < prob < 1 for prob in values(run(direction_classifier), "up_probability")
    )


def test_loading_missing_model_raises(warehouse):
    with pytest.raises(FileNotFoundError, match=DIRECTION_MODEL):
        load_model(warehouse, DIRECTION_MODEL)
