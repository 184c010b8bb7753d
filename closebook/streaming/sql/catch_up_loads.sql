WITH loads AS (FROM feed_loads),
history AS (${history_after_loads})
${metrics_of_history}
