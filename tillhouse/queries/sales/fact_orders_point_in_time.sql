-- uses: fact_orders
SELECT f.order_id, f.customer_id, f.order_date, f.sales_amount, f.city, f.state,
    v.city AS city_at_order, v.state AS state_at_order
FROM fact_orders f
LEFT JOIN customer_versions v ON v.customer_id = f.customer_id AND v.effective_start <= f.order_date
    AND coalesce(v.effective_end, TIMESTAMP 'infinity') > f.order_date
QUALIFY row_number() OVER (PARTITION BY f.order_id ORDER BY v.effective_start DESC, v.city, v.state) = 1
