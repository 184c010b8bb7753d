WITH RECURSIVE moves AS MATERIALIZED (
    SELECT ticker, report_date, row_number() OVER in_order AS bar_no,
           lag(close) OVER in_order AS previous,
           greatest(close - previous, 0)::DOUBLE AS gain,
           greatest(previous - close, 0)::DOUBLE AS loss,
           greatest(high - low, abs(high - previous), abs(low - previous))::DOUBLE AS true_range
    FROM (${daily_bars})
    WINDOW in_order AS (PARTITION BY ticker ORDER BY report_date)
),
smoothed AS (
    SELECT ticker, max(report_date) AS report_date, max(bar_no) AS bar_no,
           avg(gain) AS gain, avg(loss) AS loss, avg(true_range) AS atr
    FROM moves
    WHERE bar_no BETWEEN 2 AND 15
    GROUP BY ticker
    HAVING count(*) = 14
    UNION ALL
    SELECT moves.ticker, moves.report_date, moves.bar_no,
           (13 * smoothed.gain + moves.gain) / 14, (13 * smoothed.loss + moves.loss) / 14,
           (13 * atr + true_range) / 14
    FROM smoothed
    JOIN moves ON moves.ticker = smoothed.ticker AND moves.bar_no = smoothed.bar_no + 1
)
SELECT ticker, report_date, 100 * gain / nullif(gain + loss, 0) AS rsi, atr FROM smoothed
