-- uses: typed_orders
SELECT *, order_id IS NOT NULL AND customer_id IS NOT NULL AND product_id IS NOT NULL AND order_date IS NOT NULL AS complete
FROM typed_orders
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY seq) = 1
