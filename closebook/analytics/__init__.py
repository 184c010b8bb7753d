"""Price analytics that build on the closing metrics, per symbol and across the market."""

from closebook.analytics.clusters import correlation_clusters
from closebook.analytics.corporate_actions import dividend_yield, split_adjusted_history
from closebook.analytics.market import (
    beta_to_index,
    market_breadth,
    momentum_deciles,
    top_movers,
)
from closebook.analytics.neighbours import approx_similar_symbols
from closebook.analytics.periods import (
    calendar_filled_closes,
    latest_performance,
    period_bars,
)
from closebook.analytics.recursive import (
    exponential_averages,
    smoothed_strength_and_range,
    trend_swings,
)
from closebook.analytics.renames import renamed_symbol_groups
from closebook.analytics.sketches import approx_feed_counts, approx_return_quantiles
from closebook.analytics.trailing import (
    multi_window_means,
    price_bands,
    returns_and_volatility,
    trailing_volume_metrics,
    yearly_highs_lows,
)
from closebook.analytics.trends import (
    close_streaks,
    max_drawdown,
    moving_average_crossovers,
)
from closebook.analytics.watchlists import watchlist_correlations, watchlist_index

__all__ = [
    "approx_feed_counts",
    "approx_return_quantiles",
    "approx_similar_symbols",
    "beta_to_index",
    "calendar_filled_closes",
    "close_streaks",
    "correlation_clusters",
    "dividend_yield",
    "exponential_averages",
    "latest_performance",
    "market_breadth",
    "max_drawdown",
    "momentum_deciles",
    "moving_average_crossovers",
    "multi_window_means",
    "period_bars",
    "price_bands",
    "renamed_symbol_groups",
    "returns_and_volatility",
    "smoothed_strength_and_range",
    "split_adjusted_history",
    "top_movers",
    "trailing_volume_metrics",
    "trend_swings",
    "watchlist_correlations",
    "watchlist_index",
    "yearly_highs_lows",
]
