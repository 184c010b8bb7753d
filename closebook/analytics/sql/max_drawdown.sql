WITH days AS (
    SELECT *, max(cents) OVER (PARTITION BY ticker ORDER BY report_date) AS peak FROM (${daily_closes})
),
troughs AS (
    FROM days
    QUALIFY 1 = row_number() OVER (
        PARTITION BY ticker ORDER BY (cents::HUGEINT << 80) // peak, report_date
    )
)
SELECT ticker, 1 - cents / peak AS max_drawdown,
       (SELECT max(report_date) FROM days
        WHERE ticker = trough.ticker AND report_date < trough.report_date AND cents = trough.peak)
           AS peak_date,
       if(cents < peak, report_date, NULL) AS trough_date,
       (SELECT min(report_date) FROM days
        WHERE ticker = trough.ticker AND report_date > trough.report_date AND cents >= trough.peak
          AND trough.cents < trough.peak) AS recovery_date
FROM troughs trough
