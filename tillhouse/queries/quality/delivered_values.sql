-- uses: typed_orders, typed_products, typed_customers, business_columns
-- One row per raw row and business column, with the value as delivered and as converted.
SELECT source_name, seq, column_name, record -> 'delivered' ->> column_name AS raw_text, record ->> column_name AS converted
FROM (
    SELECT 'orders' AS source_name, seq, to_json(t) AS record FROM typed_orders t
    UNION ALL SELECT 'products', seq, to_json(t) FROM typed_products t
    UNION ALL SELECT 'customers', seq, to_json(t) FROM typed_customers t
) JOIN business_columns USING (source_name)
