-- uses: customers_since_mark
WITH at_mark AS (
    SELECT customer_id, first_name, last_name, email, phone, city, state, last_updated, seq
    FROM typed_customers
    WHERE landed_at <= (SELECT mark FROM customer_mark)
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY last_updated DESC NULLS LAST, seq) = 1
        AND email IS NOT NULL AND city IS NOT NULL AND state IS NOT NULL
)
SELECT i.*, if(s.seq IS NULL, 'inserted', 'updated') AS change_type
FROM customers_since_mark i LEFT JOIN at_mark s ON s.customer_id IS NOT DISTINCT FROM i.customer_id
UNION ALL
SELECT s.*, 'kept'
FROM at_mark s ANTI JOIN customers_since_mark i ON s.customer_id IS NOT DISTINCT FROM i.customer_id
