SELECT file_id, file_name, count(line_no) AS data_lines,
       count(*) FILTER (NOT is_good) AS bad_lines,
       min(line_no) FILTER (NOT is_good) AS first_bad_line,
       has_content AND bad_lines = 0 AS accepted
FROM (SELECT file_id, file_name, content <> '' AS has_content FROM csv_batches)
LEFT JOIN (${csv_lines}) USING (file_id)
GROUP BY file_id, file_name, has_content
