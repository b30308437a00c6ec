-- uses: silver_orders
WITH good AS (
    SELECT order_id, customer_id, product_id, order_date, quantity, unit_price, store_code, seq
    FROM typed_orders ANTI JOIN silver_orders USING (order_id)
    WHERE customer_id IS NOT NULL AND product_id IS NOT NULL AND order_date IS NOT NULL AND quantity > 0 AND unit_price > 0
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY seq) = 1
)
SELECT good.*, surviving_orders.seq AS hidden_by_seq
FROM good JOIN surviving_orders USING (order_id)
