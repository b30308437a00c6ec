-- uses: typed_customers
WITH runs AS (
    SELECT DISTINCT (date_trunc('month', landed_at) + INTERVAL 1 MONTH)::TIMESTAMP AS run_time FROM raw_customers
), seen AS (
    SELECT * FROM runs JOIN typed_customers ON landed_at < run_time
    QUALIFY row_number() OVER (PARTITION BY run_time, customer_id ORDER BY last_updated DESC NULLS LAST, seq) = 1
), moves AS (
    SELECT * FROM seen
    WHERE customer_id IS NOT NULL AND email IS NOT NULL AND city IS NOT NULL AND state IS NOT NULL
    QUALIFY [city, state] IS DISTINCT FROM lag([city, state]) OVER (PARTITION BY customer_id ORDER BY run_time)
)
SELECT customer_id::BIGINT AS customer_id, first_name, last_name, email, phone, city, state, run_time AS effective_start,
    lead(run_time) OVER (PARTITION BY customer_id ORDER BY run_time) AS effective_end,
    effective_end IS NULL AS is_current
FROM moves
