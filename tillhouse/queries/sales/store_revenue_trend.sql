-- uses: fact_orders
WITH daily AS (
    SELECT store_code, order_date, sum(sales_amount)::DECIMAL(33,2) AS revenue FROM fact_orders GROUP BY ALL
)
SELECT d.store_code, d.order_date, d.revenue,
    (sum(e.revenue) FILTER (e.order_date >= d.order_date - 6))::DECIMAL(33,2) AS revenue_7d,
    (sum(e.revenue) FILTER (e.order_date >= date_trunc('month', d.order_date)))::DECIMAL(33,2) AS month_to_date,
    max(e.revenue) FILTER (e.order_date = d.order_date - 364) AS revenue_year_ago
FROM daily d JOIN daily e ON e.store_code IS NOT DISTINCT FROM d.store_code AND e.order_date <= d.order_date
GROUP BY d.store_code, d.order_date, d.revenue
