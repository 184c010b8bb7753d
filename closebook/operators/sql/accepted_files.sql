SELECT * EXCLUDE (content)
FROM csv_batches
WHERE content <> '' AND file_id NOT IN (SELECT file_id FROM (${csv_lines}) WHERE NOT is_good)
