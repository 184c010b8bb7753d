SELECT *, ${as_day(date)} AS report_date
FROM (
    SELECT file_id, symbol, fields[1] AS date,
           try_cast(fields[2] AS DOUBLE) AS open, try_cast(fields[3] AS DOUBLE) AS high,
           try_cast(fields[4] AS DOUBLE) AS low, try_cast(fields[5] AS DOUBLE) AS close,
           try_cast(fields[6] AS DOUBLE) AS volume, fields[7] AS ticker
    FROM (${csv_lines})
    JOIN (${accepted_files}) USING (file_id)
)
