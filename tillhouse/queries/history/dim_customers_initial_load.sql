-- uses: silver_customers
SELECT customer_id::BIGINT AS customer_id, first_name, last_name, email, phone, city, state,
    TIMESTAMP '2026-01-02' AS effective_start, NULL::TIMESTAMP AS effective_end, true AS is_current
FROM silver_customers
