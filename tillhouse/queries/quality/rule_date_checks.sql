-- uses: typed_orders
SELECT DISTINCT seq, order_id, delivered.order_date AS raw_date,
    if(order_date IS NULL, 'order_date Invalid Date', 'order_date Invalid Format') AS reject_reason
FROM typed_orders
WHERE order_date IS NULL OR NOT regexp_full_match(delivered.order_date, '\d{4}-\d\d-\d\d')
