-- uses: fact_orders
SELECT order_date, category, count(*) AS total_orders,
    sum(quantity)::BIGINT AS total_quantity, sum(sales_amount)::DECIMAL(33,2) AS total_revenue
FROM fact_orders
GROUP BY order_date, category
