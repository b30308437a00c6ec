-- uses: silver_customers, customer_mark
SELECT * FROM silver_customers
WHERE (SELECT mark FROM customer_mark) IS NULL OR last_updated > (SELECT mark FROM customer_mark)
