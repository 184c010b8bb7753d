WITH runs AS (${run_intervals}),
covered AS (
    SELECT *, (SELECT max(run_id) FROM runs WHERE report_date BETWEEN first_day AND last_day) AS run_id
    FROM (${raw_with_day})
)
SELECT ${staged_columns}, run_id FROM covered WHERE run_id IS NOT NULL
