-- uses: typed_orders
SELECT landed_at::DATE AS landing_date, store_code, count(*) AS input_rows,
    count(*) FILTER (order_id IS NULL OR customer_id IS NULL OR product_id IS NULL OR order_date IS NULL) AS missing_rows,
    count(*) FILTER (quantity <= 0 OR unit_price <= 0) AS violating_rows,
    count(*) FILTER (order_date < landed_at::DATE - 1) AS late_rows
FROM typed_orders
GROUP BY landing_date, store_code
