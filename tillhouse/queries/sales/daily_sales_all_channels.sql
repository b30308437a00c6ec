-- uses: fact_orders, web_order_lines
SELECT channel, order_date, category, count(DISTINCT order_id) AS total_orders,
    sum(quantity)::BIGINT AS total_quantity, sum(sales_amount)::DECIMAL(33,2) AS total_revenue
FROM (
    SELECT 'store' AS channel, order_date, category, order_id, quantity, sales_amount FROM fact_orders
    UNION ALL
    SELECT 'web', placed_at::DATE, category, order_id, quantity, sales_amount
    FROM web_order_lines JOIN silver_products USING (product_id)
    WHERE order_id IS NOT NULL AND placed_at IS NOT NULL AND quantity > 0 AND unit_price > 0
)
GROUP BY channel, order_date, category
