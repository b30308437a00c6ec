-- uses: typed_customers
WITH dated AS (
    SELECT * FROM typed_customers
    WHERE customer_id IS NOT NULL AND last_updated IS NOT NULL
        AND email IS NOT NULL AND city IS NOT NULL AND state IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id, last_updated ORDER BY seq) = 1
), moves AS (
    SELECT * FROM dated
    QUALIFY [city, state] IS DISTINCT FROM lag([city, state]) OVER (PARTITION BY customer_id ORDER BY last_updated)
)
SELECT customer_id::BIGINT AS customer_id, first_name, last_name, email, phone, city, state, last_updated AS effective_start,
    lead(last_updated) OVER (PARTITION BY customer_id ORDER BY last_updated) AS effective_end,
    effective_end IS NULL AS is_current
FROM moves
