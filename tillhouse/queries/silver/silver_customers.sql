-- uses: surviving_customers
SELECT customer_id, first_name, last_name, email, phone, city, state, last_updated, seq
FROM surviving_customers
WHERE complete AND email IS NOT NULL
