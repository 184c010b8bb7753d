CASE WHEN regexp_full_match(trim($value, ' '), '\d{4}-\d{2}-\d{2}') AND trim($value, ' ') > '0001'
     THEN try_cast(trim($value, ' ') AS DATE) END
