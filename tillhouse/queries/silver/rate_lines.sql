SELECT *, CASE WHEN json_valid(json_line) THEN json_type(json_line) = 'OBJECT' ELSE false END AS is_object
FROM raw_exchange_rates
WHERE regexp_matches(json_line, '[^[:space:]]')
