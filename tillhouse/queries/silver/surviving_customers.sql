-- uses: typed_customers
SELECT *, city IS NOT NULL AND state IS NOT NULL AS complete
FROM typed_customers
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY last_updated DESC NULLS LAST, seq) = 1
