"""Data quality checks for bars, files, loads, coverage and the published report."""

from closebook.quality.bars import (
    level_shifts,
    price_spikes,
    provisional_bars,
    validate_raw_bars,
)
from closebook.quality.coverage import (
    missing_sessions,
    reconcile_report,
    session_coverage,
    staging_coverage,
    staging_drift,
    symbol_freshness,
)
from closebook.quality.loads import (
    delivery_delays,
    load_audit,
    superseded_loads,
    validate_csv_batches,
)
from closebook.quality.repairs import load_rescalings, refetch_requests
from closebook.quality.watchlists import watchlist_problems

__all__ = [
    "delivery_delays",
    "level_shifts",
    "load_audit",
    "load_rescalings",
    "missing_sessions",
    "price_spikes",
    "provisional_bars",
    "reconcile_report",
    "refetch_requests",
    "session_coverage",
    "staging_coverage",
    "staging_drift",
    "superseded_loads",
    "symbol_freshness",
    "validate_csv_batches",
    "validate_raw_bars",
    "watchlist_problems",
]
