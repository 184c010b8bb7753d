-- The days that the volatility model learns from and is tested on.
WITH moves AS (SELECT *, least(0.2, abs(daily_return)) AS move FROM (${daily_returns}))
SELECT ticker, report_date,
       avg(move) OVER (in_order ROWS BETWEEN 20 PRECEDING AND CURRENT ROW) AS recent_move,
       avg(move) OVER (in_order ROWS BETWEEN 1 FOLLOWING AND 21 FOLLOWING) AS future_move,
       lead(report_date, 21) OVER in_order AS known_on
FROM moves
WINDOW in_order AS (PARTITION BY ticker ORDER BY report_date)
QUALIFY row_number() OVER in_order >= 51 AND known_on IS NOT NULL
