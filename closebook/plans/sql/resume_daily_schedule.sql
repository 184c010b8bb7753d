-- A day is last replaced by the next day's run, and the final day by its own.
WITH history AS (
    SELECT ticker, report_date, close FROM (${raw_with_day}) WHERE report_date < '2024-06-30'
    UNION ALL
    SELECT ticker, report_date, close
    FROM (${feed_as_raw})
    WHERE report_date BETWEEN '2024-06-30' AND '2024-07-13'
      AND ${as_utc_day(fetched_at)} <= least(report_date + 1, DATE '2024-07-13')
    QUALIFY load_id = max(load_id) OVER (PARTITION BY ticker, report_date)
)
SELECT * FROM (${metrics_of_history}) WHERE report_date >= '2024-06-30'
