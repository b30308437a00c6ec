-- uses: surviving_orders, surviving_products, surviving_customers, silver_exchange_rates
WITH survivors AS (
    SELECT 'orders' AS source_name, seq, complete, to_json(s) AS record FROM surviving_orders s
    UNION ALL SELECT 'products', seq, complete, to_json(s) FROM surviving_products s
    UNION ALL SELECT 'customers', seq, complete, to_json(s) FROM surviving_customers s
    UNION ALL SELECT 'exchange_rates', seq, true, to_json(s) FROM silver_exchange_rates s
), verdicts AS (
    SELECT source_name, seq, complete,
        CASE WHEN NOT coalesce(json_exists(record, column_name), false) THEN false
            WHEN rule_name IN ('not_null', 'valid_date') THEN (record ->> column_name) IS NULL
            WHEN rule_name = 'greater_than' AND isfinite(try_cast(rule_value AS DOUBLE))
                AND column_name IN ('order_id', 'customer_id', 'product_id', 'quantity', 'unit_price', 'cost_price')
                THEN try_cast(record ->> column_name AS DOUBLE) <= try_cast(rule_value AS DOUBLE)
            ELSE false
        END AS violated
    FROM survivors LEFT JOIN quality_rules ON table_name = source_name
), fates AS (
    SELECT source_name,
        CASE WHEN NOT complete THEN 'dropped' WHEN bool_or(violated) THEN 'rejected'
            WHEN bool_or(violated IS NULL) THEN 'dropped' ELSE 'valid'
        END AS fate
    FROM verdicts GROUP BY source_name, seq, complete
), received AS (
    SELECT 'orders' AS source_name, count(*) AS input_rows FROM raw_orders
    UNION ALL SELECT 'products', count(*) FROM raw_products
    UNION ALL SELECT 'customers', count(*) FROM raw_customers
    UNION ALL SELECT 'exchange_rates', count(*) FROM rate_lines
)
SELECT source_name, input_rows, input_rows - count(fate) AS duplicate_rows,
    count(*) FILTER (fate = 'dropped') AS dropped_rows,
    count(*) FILTER (fate = 'rejected') AS rejected_rows,
    count(*) FILTER (fate = 'valid') AS valid_rows
FROM received LEFT JOIN fates USING (source_name)
WHERE source_name IN (SELECT source_name FROM source_config WHERE is_active = 'Y')
GROUP BY source_name, input_rows
