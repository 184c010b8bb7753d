WITH sheet AS (
    SELECT ticker, day AS report_date, count(*) AS sheet_rows, any_value(close_price) AS cell
    FROM (SELECT *, ${as_day(report_date)} AS day FROM report_sheet WHERE length(report_date) = 10)
    WHERE ticker IS NOT NULL AND day BETWEEN '2023-01-01' AND '2024-06-30'
    GROUP BY ticker, day
),
history AS (
    SELECT ticker, report_date, close_price AS stored_close
    FROM (${daily_closes})
    WHERE report_date BETWEEN '2023-01-01' AND '2024-06-30' AND ticker IN (SELECT ticker FROM sheet)
)
SELECT ticker, report_date,
       CASE WHEN sheet_rows IS NULL THEN 'missing'
            WHEN stored_close IS NULL THEN 'extra'
            WHEN sheet_rows > 1 THEN 'repeated'
            WHEN regexp_full_match(cell, '-?[0-9]+(\.[0-9]+)?') IS NOT TRUE THEN 'unreadable'
            WHEN try_cast(cell AS DECIMAL(38, 26)) IS DISTINCT FROM stored_close::DECIMAL(38, 26)
                THEN 'outdated'
       END AS problem,
       coalesce(sheet_rows, 0) AS sheet_rows, stored_close
FROM sheet
FULL JOIN history USING (ticker, report_date)
WHERE problem IS NOT NULL
