"""Statistical models learned from the price history."""

from closebook.models.anomalies import bar_anomaly_scores
from closebook.models.behaviour import behaviour_clusters
from closebook.models.factor import market_factor
from closebook.models.next_day import direction_classifier, next_return_regression
from closebook.models.regimes import market_regimes
from closebook.models.volatility import volatility_forecast

__all__ = [
    "bar_anomaly_scores",
    "behaviour_clusters",
    "direction_classifier",
    "market_factor",
    "market_regimes",
    "next_return_regression",
    "volatility_forecast",
]
