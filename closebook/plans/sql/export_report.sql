SELECT row_number() OVER (
           ORDER BY ticker, report_date, close_price NULLS LAST, close_price__dod_delta NULLS LAST
       ) AS line_no,
       *
FROM (${closing_metrics})
WHERE report_date BETWEEN '2023-01-01' AND '2024-06-30'
