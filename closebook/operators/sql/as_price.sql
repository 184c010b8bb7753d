try_cast(round(try_cast(printf('%.15g', $value) AS DECIMAL(38, 20)), 2) AS DECIMAL(18, 2))
