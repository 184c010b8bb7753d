WITH bars AS (
    SELECT *, sign(close - lag(close) OVER (PARTITION BY ticker ORDER BY report_date)) AS direction
    FROM (${daily_bars})
)
SELECT ticker, report_date, volume,
       avg(volume) OVER frame AS mean_volume,
       volume / nullif(mean_volume, 0) AS relative_volume,
       sum(volume * close) OVER frame / nullif(sum(volume) OVER frame, 0) AS weighted_close,
       coalesce(sum(direction * volume) OVER in_order, 0) AS on_balance_volume
FROM bars
WINDOW in_order AS (PARTITION BY ticker ORDER BY report_date),
       frame AS (in_order ROWS BETWEEN 21 PRECEDING AND 1 PRECEDING)
