-- uses: silver_customers, dim_customers_current
WITH corrected AS (
    SELECT * REPLACE (if(customer_id = 2000, 'Mumbai', city) AS city) FROM silver_customers
), merged AS (
    SELECT v.* REPLACE (
        if(u.customer_id IS NULL, v.effective_end, TIMESTAMP '2026-01-02') AS effective_end,
        v.is_current AND u.customer_id IS NULL AS is_current
    )
    FROM customer_versions v
    LEFT JOIN corrected u ON u.customer_id = v.customer_id AND v.is_current AND (u.city != v.city OR u.state != v.state)
    UNION ALL
    SELECT customer_id, first_name, last_name, email, phone, city, state, TIMESTAMP '2026-01-02', NULL, true
    FROM corrected ANTI JOIN dim_customers_current USING (customer_id, city, state)
    WHERE customer_id IS NOT NULL
)
SELECT rank() OVER (ORDER BY effective_start)::INT AS version_no, *
FROM merged
WHERE customer_id = 2000
