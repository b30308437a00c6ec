-- uses: fact_orders
SELECT order_id, quantity, unit_price, sales_amount
FROM fact_orders
ORDER BY order_id
LIMIT 10
