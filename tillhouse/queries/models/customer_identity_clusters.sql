-- uses: typed_customers
WITH RECURSIVE contacts AS (
    SELECT customer_id, translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS contact
    FROM typed_customers
    WHERE contains(email, '@')
    UNION
    SELECT customer_id, regexp_replace(phone, '\D', '', 'g') AS digits
    FROM typed_customers
    WHERE length(digits) = 10 AND digits != repeat(digits[1], 10)
), links AS (
    SELECT DISTINCT a.customer_id AS here, b.customer_id AS there
    FROM contacts a JOIN contacts b ON a.contact = b.contact AND a.customer_id != b.customer_id
), reached AS (
    SELECT customer_id, customer_id AS member FROM typed_customers WHERE customer_id IS NOT NULL
    UNION
    SELECT customer_id, there FROM reached JOIN links ON here = member
)
SELECT customer_id, min(member) AS cluster_id, count(*) AS cluster_size
FROM reached
GROUP BY customer_id
