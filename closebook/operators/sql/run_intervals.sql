SELECT run_id, ${as_utc_day(interval_start)} AS first_day, ${as_utc_day(interval_end)} AS last_day
FROM build_runs
