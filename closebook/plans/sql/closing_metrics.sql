WITH history AS (${raw_with_day})
${metrics_of_history}
