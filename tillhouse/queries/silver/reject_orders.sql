-- uses: surviving_orders
SELECT order_id, customer_id, product_id, order_date, quantity, unit_price, store_code, seq, true AS is_rejected,
    CASE WHEN quantity <= 0 THEN 'quantity <= 0' ELSE 'unit_price <= 0' END AS reject_reason
FROM surviving_orders
WHERE complete AND (quantity <= 0 OR unit_price <= 0)
