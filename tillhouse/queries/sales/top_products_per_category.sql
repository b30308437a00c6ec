-- uses: fact_orders, dim_products
WITH sold AS (
    SELECT product_id, sum(quantity)::BIGINT AS total_quantity, sum(sales_amount)::DECIMAL(33,2) AS total_revenue
    FROM fact_orders
    GROUP BY product_id
)
SELECT category, row_number() OVER (PARTITION BY category ORDER BY total_revenue DESC, product_id)::INT AS revenue_rank,
    product_id, product_name, total_quantity, total_revenue,
    total_revenue::DOUBLE / (sum(total_revenue) OVER (PARTITION BY category))::DOUBLE AS revenue_share
FROM sold JOIN dim_products USING (product_id)
QUALIFY revenue_rank <= 10
