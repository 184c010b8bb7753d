"""Jobs that load, maintain, transform and publish the warehouse's tables."""

from closebook.plans.csv_loads import load_csv_batches, restore_from_archive
from closebook.plans.database import (
    database_bulk_load,
    database_range_replace,
    database_report_read,
)
from closebook.plans.history import (
    compact_raw_history,
    purge_date_range,
    replay_range_loads,
    upsert_latest_bars,
)
from closebook.plans.revisions import (
    bar_revision_history,
    mart_change_feed,
    point_in_time_metrics,
    preview_load_changes,
)
from closebook.plans.symbols import onboard_symbols, union_symbol_sources

__all__ = [
    "bar_revision_history",
    "compact_raw_history",
    "database_bulk_load",
    "database_range_replace",
    "database_report_read",
    "load_csv_batches",
    "mart_change_feed",
    "onboard_symbols",
    "point_in_time_metrics",
    "preview_load_changes",
    "purge_date_range",
    "replay_range_loads",
    "restore_from_archive",
    "union_symbol_sources",
    "upsert_latest_bars",
]
