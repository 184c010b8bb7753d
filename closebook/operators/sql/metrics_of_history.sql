-- The mart for a relation `history` with ticker, report_date and an unrounded close.
SELECT ticker, report_date, close_price, delta::DECIMAL(19, 2) AS close_price__dod_delta,
       sum(long_rows * short_cents) / nullif(100 * sum(long_rows * short_count), 0)
           AS close_price__avg_prev20days,
       sum(short_rows * long_cents) / nullif(100 * sum(short_rows * long_count), 0)
           AS close_price__avg_prev50days
FROM (
    SELECT *,
           close_price::DECIMAL(20, 2) - lag(close_price) OVER in_order AS delta,
           count(*) OVER short AS short_rows,
           count(close_price) OVER short AS short_count,
           sum((close_price::DECIMAL(24, 2) * 100)::BIGINT) OVER short AS short_cents,
           count(*) OVER long AS long_rows,
           count(close_price) OVER long AS long_count,
           sum((close_price::DECIMAL(24, 2) * 100)::BIGINT) OVER long AS long_cents
    FROM (
        SELECT ticker, report_date, ${as_price(close)} AS close_price,
               row_number() OVER () AS copy_id
        FROM history
        WHERE report_date IS NOT NULL
    )
    WINDOW in_order AS (PARTITION BY ticker ORDER BY report_date, close_price NULLS LAST, copy_id),
           short AS (in_order ROWS BETWEEN 21 PRECEDING AND 1 PRECEDING),
           long AS (in_order ROWS BETWEEN 51 PRECEDING AND 1 PRECEDING)
)
GROUP BY ticker, report_date, close_price, delta
