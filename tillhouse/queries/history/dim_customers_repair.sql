WITH starts AS (
    SELECT * FROM customer_versions
    WHERE customer_id IS NOT NULL AND (effective_end IS NULL OR effective_end > effective_start)
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, effective_start
        ORDER BY effective_end DESC NULLS FIRST, first_name NULLS FIRST, last_name NULLS FIRST,
            email NULLS FIRST, phone NULLS FIRST, city, state
    ) = 1
), moves AS (
    SELECT * FROM starts
    QUALIFY [city, state] IS DISTINCT FROM lag([city, state]) OVER (PARTITION BY customer_id ORDER BY effective_start)
)
SELECT * REPLACE (
    lead(effective_start) OVER timeline AS effective_end,
    lead(effective_start) OVER timeline IS NULL AS is_current
)
FROM moves
WINDOW timeline AS (PARTITION BY customer_id ORDER BY effective_start)
