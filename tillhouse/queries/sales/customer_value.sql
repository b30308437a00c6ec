-- uses: fact_orders
WITH favourites AS (
    SELECT customer_id, category AS top_category
    FROM fact_orders
    GROUP BY customer_id, category
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY sum(sales_amount) DESC, category) = 1
)
SELECT customer_id, min(order_date) AS first_order_date, max(order_date) AS last_order_date,
    ((SELECT max(order_date) FROM fact_orders) - max(order_date))::INT AS recency_days,
    count(*) AS total_orders, sum(sales_amount)::DECIMAL(33,2) AS total_revenue, top_category
FROM fact_orders JOIN favourites USING (customer_id)
GROUP BY customer_id, top_category
