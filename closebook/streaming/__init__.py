"""Streaming jobs that consume the input tables as new files land.

Corrections can arrive hundreds of days late, so no watermark could safely expire state. These jobs
persist their state in tables instead, and each micro-batch runs as an ordinary batch job that can
pre-aggregate before shuffling. Table writes pass the micro-batch ID as their `mark`, so they are
idempotent when Spark replays a batch after a failure.
"""

from closebook.streaming.board import stream_latest_close
from closebook.streaming.feed import (
    stream_distinct_bars,
    stream_feed_monitor,
    stream_move_alerts,
)
from closebook.streaming.loads import catch_up_loads, stream_csv_staging

__all__ = [
    "catch_up_loads",
    "stream_csv_staging",
    "stream_distinct_bars",
    "stream_feed_monitor",
    "stream_latest_close",
    "stream_move_alerts",
]
