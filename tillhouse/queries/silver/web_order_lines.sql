SELECT order_id, line_no::INT AS line_no, customer_id, placed_at, delivery.address.city, delivery.address.state,
    line.product_id, line.quantity, line.unit_price,
    (line.quantity * line.unit_price::DECIMAL(22,2))::DECIMAL(22,2) AS sales_amount
FROM (
    SELECT *, unnest(order_lines) AS line, generate_subscripts(order_lines, 1) AS line_no
    FROM (SELECT DISTINCT * FROM web_orders)
)
WHERE line IS NOT NULL
