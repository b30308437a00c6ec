-- uses: surviving_orders
SELECT order_id, customer_id, product_id, order_date, quantity, unit_price, store_code, seq
FROM surviving_orders
WHERE complete AND quantity > 0 AND unit_price > 0
