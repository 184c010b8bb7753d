SELECT file_id, ${staged_columns} FROM (${accepted_file_bars}) WHERE report_date IS NOT NULL
