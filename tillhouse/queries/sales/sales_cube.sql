-- uses: fact_orders
SELECT order_month, category, state, count(*) AS total_orders, count(DISTINCT customer_id) AS buyers,
    sum(quantity)::BIGINT AS total_quantity, sum(sales_amount)::DECIMAL(33,2) AS total_revenue
FROM (SELECT *, date_trunc('month', order_date)::DATE AS order_month FROM fact_orders)
GROUP BY CUBE (order_month, category, state)
HAVING count(*) > 0
