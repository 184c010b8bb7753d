WITH RECURSIVE days AS MATERIALIZED (
    SELECT ticker, report_date, cents / 100 AS close,
           row_number() OVER (PARTITION BY ticker ORDER BY report_date) AS day_no
    FROM (${daily_closes})
),
smoothed AS (
    SELECT ticker, report_date, day_no, close AS fast, close AS slow, 0::DOUBLE AS signal
    FROM days
    WHERE day_no = 1
    UNION ALL
    SELECT days.ticker, days.report_date, days.day_no,
           fast + 2 / 13 * (close - fast) AS next_fast,
           slow + 2 / 27 * (close - slow) AS next_slow,
           signal + 2 / 10 * (next_fast - next_slow - signal)
    FROM smoothed
    JOIN days ON days.ticker = smoothed.ticker AND days.day_no = smoothed.day_no + 1
)
SELECT ticker, report_date, fast AS ema_12, slow AS ema_26, round(fast - slow, 6) AS macd,
       round(signal, 6) AS macd_signal
FROM smoothed
