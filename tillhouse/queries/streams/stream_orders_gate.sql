-- uses: typed_orders
SELECT seq, order_id, customer_id, product_id, order_date, quantity, unit_price, store_code,
    CASE WHEN order_id IS NULL OR customer_id IS NULL OR product_id IS NULL OR order_date IS NULL THEN 'dropped'
        WHEN quantity <= 0 OR unit_price <= 0 THEN 'rejected'
        WHEN quantity IS NULL OR unit_price IS NULL THEN 'dropped'
        ELSE 'valid'
    END AS outcome,
    CASE WHEN outcome = 'rejected' THEN if(quantity <= 0, 'quantity <= 0', 'unit_price <= 0') END AS reject_reason
FROM typed_orders
