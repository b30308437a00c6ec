-- uses: surviving_customers
SELECT seq, customer_id, phone, reason IS NOT NULL AS is_rejected, reason AS reject_reason
FROM (
    SELECT *,
        CASE WHEN email IS NULL THEN 'email is NULL'
            WHEN phone IS NULL OR NOT regexp_full_match(phone, '\d{10}') THEN 'phone Invalid Phone'
        END AS reason
    FROM surviving_customers
    WHERE complete
)
