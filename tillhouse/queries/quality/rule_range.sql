-- uses: silver_orders
SELECT order_id, quantity, unit_price,
    if(quantity BETWEEN 1 AND 10, 'unit_price out of range', 'quantity out of range') AS reject_reason
FROM silver_orders
WHERE quantity NOT BETWEEN 1 AND 10 OR unit_price NOT BETWEEN 100 AND 50000
