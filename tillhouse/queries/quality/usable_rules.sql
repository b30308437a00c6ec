-- uses: business_columns
SELECT *, column_name IN ('order_id', 'customer_id', 'product_id', 'quantity', 'unit_price', 'cost_price') AS is_number,
    try_cast(rule_value AS DOUBLE) AS threshold,
    try_cast(split_part(rule_value, '..', 1) AS DOUBLE) AS low,
    try_cast(split_part(rule_value, '..', 2) AS DOUBLE) AS high
FROM quality_rules
WHERE (table_name, column_name) IN (SELECT (source_name, column_name) FROM business_columns)
    AND (rule_name IN ('not_null', 'valid_date', 'valid_phone')
        OR (rule_name = 'date_format' AND rule_value = 'YYYY-MM-DD')
        OR (rule_name = 'greater_than' AND is_number AND isfinite(threshold))
        OR (rule_name = 'range' AND is_number AND isfinite(low) AND isfinite(high)))
