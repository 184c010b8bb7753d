WITH new_symbols AS (${watched_symbols} EXCEPT SELECT ticker FROM raw_bars),
history AS (
    SELECT ticker, report_date, close FROM (${raw_with_day})
    UNION ALL
    SELECT ticker, report_date, close
    FROM (${feed_as_raw})
    WHERE ticker IN (FROM new_symbols)
    QUALIFY load_id = max(load_id) OVER (PARTITION BY ticker, report_date)
)
SELECT *, ticker IN (FROM new_symbols) AS is_new FROM (${metrics_of_history})
