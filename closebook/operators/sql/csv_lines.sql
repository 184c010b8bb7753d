-- Every data line of every file, with its unquoted fields and whether it is good.
SELECT file_id, line_no, fields,
       is_seven_fields
       AND coalesce(length(fields[1]), 0) <= 12
       AND coalesce(length(fields[7]), 0) <= 20
       AND list_bool_and([
           field IS NULL OR regexp_full_match(
               trim(field, ' '), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN|inf|-inf'
           )
           FOR field IN fields[2:6]
       ]) AS is_good
FROM (
    SELECT file_id, line_no,
           regexp_full_match(line || ',', '(("([^"]|"")*"|[^",][^,]*)?,){7}') AS is_seven_fields,
           [
               nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')
               FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
           ] AS fields
    FROM (
        SELECT file_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
        FROM (
            SELECT file_id,
                   string_split_regex(regexp_replace(content, '\r?\n$', ''), '\r?\n') AS lines
            FROM csv_batches
        )
    )
    WHERE line_no > 1
)
