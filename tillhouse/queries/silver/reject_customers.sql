-- uses: surviving_customers
SELECT customer_id, first_name, last_name, email, phone, city, state, last_updated, seq,
    true AS is_rejected, 'email is NULL' AS reject_reason
FROM surviving_customers
WHERE complete AND email IS NULL
