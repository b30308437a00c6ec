-- uses: typed_orders, typed_products, typed_customers
WITH early_orders AS (
    SELECT * FROM typed_orders WHERE landed_at < '2025-12-01'
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY seq) = 1
), early_products AS (
    SELECT * FROM typed_products WHERE landed_at < '2025-12-01'
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY seq) = 1
), early_customers AS (
    SELECT * FROM typed_customers WHERE landed_at < '2025-12-01'
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY last_updated DESC NULLS LAST, seq) = 1
)
SELECT order_id, customer_id, product_id, order_date, store_code, quantity, unit_price,
    category, sub_category, brand, city, state,
    (quantity * unit_price::DECIMAL(22,2))::DECIMAL(22,2) AS sales_amount
FROM early_orders JOIN early_products USING (product_id) JOIN early_customers USING (customer_id)
WHERE order_id IS NOT NULL AND order_date IS NOT NULL AND quantity > 0 AND unit_price > 0
    AND category IS NOT NULL AND sub_category IS NOT NULL AND brand IS NOT NULL AND cost_price > 0
    AND city IS NOT NULL AND state IS NOT NULL AND email IS NOT NULL
