WITH faults AS (
    SELECT symbol, coalesce(last_date + 1, DATE '2023-02-16') AS first_day,
           DATE '2024-06-29' AS last_day, status AS reason
    FROM (${symbol_freshness})
    WHERE status IN ('stale', 'no_history')
    UNION ALL
    SELECT ticker, first_missing, last_missing, 'gap' FROM (${missing_sessions})
    UNION ALL
    SELECT ticker, report_date, report_date, 'spike' FROM (${price_spikes})
),
listed AS (
    SELECT symbol, first_day, least(last_day, delisted_on) AS last_day, reason
    FROM faults
    LEFT JOIN listings USING (symbol)
    WHERE first_day <= least(last_day, delisted_on)
),
stored AS (
    SELECT DISTINCT ticker, report_date FROM (${raw_with_day}) WHERE report_date IS NOT NULL
),
last_before_a_break AS (
    FROM stored EXCEPT SELECT ticker, report_date - 1 FROM stored
),
wanted AS (
    SELECT symbol, first_day, reason,
           if(next_day.ticker IS NULL, last_day, stretch.report_date) AS last_day
    FROM listed
    LEFT JOIN stored next_day ON next_day.ticker = symbol AND next_day.report_date = last_day + 1
    ASOF LEFT JOIN last_before_a_break stretch
        ON stretch.ticker = symbol AND listed.last_day < stretch.report_date
),
openers AS (
    SELECT DISTINCT symbol, first_day
    FROM wanted
    WHERE NOT EXISTS (
        FROM wanted earlier
        WHERE earlier.symbol = wanted.symbol
          AND earlier.first_day < wanted.first_day
          AND earlier.last_day + 8 >= wanted.first_day
    )
)
SELECT wanted.symbol, openers.first_day AS start_date, max(last_day) + 1 AS end_date,
       string_agg(DISTINCT reason, ',' ORDER BY reason) AS reasons
FROM wanted
ASOF JOIN openers ON wanted.symbol = openers.symbol AND wanted.first_day >= openers.first_day
WHERE wanted.symbol IN (${watched_symbols})
GROUP BY wanted.symbol, openers.first_day
