SELECT ticker, max(report_date) AS last_date, arg_max(close_price, report_date) AS close_price,
       arg_max(cents, report_date) / arg_max(cents, report_date) FILTER (report_date <= '2024-06-23') - 1
           AS return_week,
       arg_max(cents, report_date) / arg_max(cents, report_date) FILTER (report_date <= '2024-05-31') - 1
           AS return_month,
       arg_max(cents, report_date) / arg_max(cents, report_date) FILTER (report_date <= '2023-12-31') - 1
           AS return_ytd,
       arg_max(cents, report_date) / arg_max(cents, report_date) FILTER (report_date <= '2023-06-30') - 1
           AS return_year
FROM (${daily_closes})
WHERE report_date <= '2024-06-30'
GROUP BY ticker
