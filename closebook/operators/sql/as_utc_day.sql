timezone('UTC', $value)::DATE
