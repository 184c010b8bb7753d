WITH before_loads AS MATERIALIZED (${closing_metrics}),
after_loads AS MATERIALIZED (${catch_up_loads}),
changed AS (
    SELECT ticker, report_date FROM (FROM before_loads EXCEPT FROM after_loads)
    UNION
    SELECT ticker, report_date FROM (FROM after_loads EXCEPT FROM before_loads)
)
SELECT *,
       CASE WHEN (ticker, report_date) NOT IN (SELECT (ticker, report_date) FROM before_loads) THEN 'insert'
            WHEN (ticker, report_date) NOT IN (SELECT (ticker, report_date) FROM after_loads) THEN 'delete'
            ELSE 'update' END AS change_type
FROM changed
