WITH monthly AS (
    SELECT ticker, date_trunc('month', report_date)::DATE AS month_start, arg_max(cents, report_date) AS cents
    FROM (${daily_closes})
    GROUP BY ALL
),
ranked AS (
    SELECT own.month_start, own.cents / base.cents - 1 AS momentum,
           later.cents / own.cents - 1 AS next_return,
           row_number() OVER (
               PARTITION BY own.month_start ORDER BY (own.cents::HUGEINT << 80) // base.cents, own.ticker
           ) - 1 AS number,
           count(*) OVER (PARTITION BY own.month_start) AS entrants
    FROM monthly own
    JOIN monthly base ON base.ticker = own.ticker AND base.month_start = own.month_start - INTERVAL 6 MONTHS
    LEFT JOIN monthly later ON later.ticker = own.ticker AND later.month_start = own.month_start + INTERVAL 1 MONTH
)
SELECT month_start, 10 * number // entrants + 1 AS decile, count(*) AS tickers,
       avg(momentum) AS mean_momentum, avg(next_return) AS mean_next_return
FROM ranked
GROUP BY ALL
