WITH loads AS (FROM feed_loads WHERE landed_at < TIMESTAMPTZ '2024-07-05 00:00:00+00'),
history AS (${history_after_loads})
${metrics_of_history}
