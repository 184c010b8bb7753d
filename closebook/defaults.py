"""Default job arguments. Scheduled runs pass their own dates instead."""

from datetime import date

from closebook.intervals import Interval

RUN_DATE = date(2024, 6, 30)
REPORT_START = date(2023, 1, 1)
REPORT_INTERVAL = Interval(REPORT_START, RUN_DATE)

# Every extract reloads this many calendar days so that history picks up upstream corrections.
RELOAD_DAYS = 500

# The published "prev20" and "prev50" means have always covered 21 and 51 trading rows.
SHORT_WINDOW = 21
LONG_WINDOW = 51

INDEX_TICKER = "ALLMKT"

# Train/test split: models train on outcomes known before this date and are tested on the rest.
TEST_START = date(2024, 1, 1)
