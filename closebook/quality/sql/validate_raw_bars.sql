WITH flagged AS (
    SELECT ticker,
           report_date IS NULL AS bad_date,
           (isfinite(open) AND isfinite(high) AND isfinite(low) AND isfinite(close)
               AND isfinite(volume)) IS NOT TRUE AS missing_number,
           NOT missing_number AND (open <= 0 OR high <= 0 OR low <= 0 OR close <= 0 OR volume < 0)
               AS bad_sign,
           NOT missing_number AND NOT (open BETWEEN low AND high AND close BETWEEN low AND high)
               AS bad_range,
           count(report_date) OVER (PARTITION BY ticker, report_date) > 1 AS repeated_day
    FROM (${raw_with_day})
)
SELECT ticker, count(*) AS total_rows,
       count(*) FILTER (bad_date) AS bad_date,
       count(*) FILTER (missing_number) AS missing_number,
       count(*) FILTER (bad_sign) AS bad_sign,
       count(*) FILTER (bad_range) AS bad_range,
       count(*) FILTER (repeated_day) AS repeated_day,
       count(*) FILTER (NOT (bad_date OR missing_number OR bad_sign OR bad_range OR repeated_day))
           AS clean_rows
FROM flagged
GROUP BY ticker
