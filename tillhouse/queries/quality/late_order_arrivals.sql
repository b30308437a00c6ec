-- uses: silver_orders
SELECT *, (sum(total_revenue) OVER (ORDER BY delay_days))::DOUBLE / (sum(total_revenue) OVER ())::DOUBLE AS cumulative_share
FROM (
    SELECT (landed_at::DATE - order_date)::INT AS delay_days, count(*) AS total_orders,
        sum(quantity * unit_price::DECIMAL(22,2))::DECIMAL(33,2) AS total_revenue
    FROM surviving_orders SEMI JOIN silver_orders USING (order_id)
    GROUP BY delay_days
)
