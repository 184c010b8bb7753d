WITH framed AS (
    SELECT *,
           avg(close_price) OVER frame AS trailing_mean,
           stddev_samp(cents) OVER frame / 100 AS trailing_sd,
           21 * cents - sum(cents) OVER frame AS gap,
           21 * sum(cents::HUGEINT * cents) OVER frame
               - sum(cents) OVER frame * sum(cents) OVER frame AS spread
    FROM (${daily_closes})
    WINDOW frame AS (PARTITION BY ticker ORDER BY report_date ROWS BETWEEN 21 PRECEDING AND 1 PRECEDING)
    QUALIFY count(*) OVER frame = 21
)
SELECT ticker, report_date, close_price, trailing_mean, trailing_sd,
       CASE WHEN 20 * gap * gap <= 4 * 21 * spread THEN 'inside' WHEN gap > 0 THEN 'above'
            ELSE 'below' END AS band
FROM framed
