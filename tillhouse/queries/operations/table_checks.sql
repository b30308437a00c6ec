-- uses: fact_orders, silver_exchange_rates, dim_customers_initial_load, dim_products
SELECT *, if(check_name = 'not_empty', observed > 0, observed = 0) AS passed
FROM (
    SELECT 1, 'not_empty', 'bronze_orders', count(*) FROM raw_orders
    UNION ALL SELECT 2, 'not_empty', 'bronze_products', count(*) FROM raw_products
    UNION ALL SELECT 3, 'not_empty', 'bronze_customers', count(*) FROM raw_customers
    UNION ALL SELECT 4, 'not_empty', 'bronze_exchange_rates', count(*) FROM rate_lines
    UNION ALL SELECT 5, 'not_empty', 'silver_orders', count(*) FROM silver_orders
    UNION ALL SELECT 6, 'not_empty', 'silver_products', count(*) FROM silver_products
    UNION ALL SELECT 7, 'not_empty', 'silver_customers', count(*) FROM silver_customers
    UNION ALL SELECT 8, 'not_empty', 'silver_exchange_rates', count(*) FROM silver_exchange_rates
    UNION ALL SELECT 9, 'not_empty', 'fact_orders', count(*) FROM fact_orders
    UNION ALL SELECT 10, 'not_empty', 'dim_customers', count(*) FROM dim_customers_initial_load
    UNION ALL SELECT 11, 'not_empty', 'dim_products', count(*) FROM dim_products
    UNION ALL SELECT 12, 'no_nulls', 'fact_orders', count(*) FROM fact_orders
        WHERE order_date IS NULL OR (category || sub_category || brand || city || state) IS NULL
    UNION ALL SELECT 13, 'no_duplicates', 'fact_orders', count(*)
        FROM (SELECT order_id FROM fact_orders GROUP BY order_id HAVING count(*) > 1)
    UNION ALL SELECT 14, 'positive_sales', 'fact_orders', count(*) FROM fact_orders WHERE sales_amount <= 0
) AS measured (check_no, check_name, table_name, observed)
