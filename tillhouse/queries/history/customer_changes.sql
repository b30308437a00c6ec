-- uses: silver_customers, dim_customers_current
SELECT s.customer_id::BIGINT AS customer_id, if(v.customer_id IS NULL, 'new', 'moved') AS change_type,
    v.city AS old_city, v.state AS old_state, s.city AS new_city, s.state AS new_state
FROM (SELECT * FROM silver_customers ANTI JOIN dim_customers_current USING (customer_id, city, state)) s
LEFT JOIN dim_customers_current v ON v.customer_id = s.customer_id
WHERE s.customer_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY s.customer_id ORDER BY v.effective_start DESC, v.city, v.state) = 1
