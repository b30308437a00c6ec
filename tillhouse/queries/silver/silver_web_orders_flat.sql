SELECT order_id, customer_id, placed_at, unnest(if(len(coupons) > 0, coupons, [NULL])) AS coupons,
    delivery.carrier AS delivery_carrier,
    delivery.address.city AS delivery_address_city,
    delivery.address.state AS delivery_address_state,
    line.product_id AS order_lines_product_id,
    line.quantity AS order_lines_quantity,
    line.unit_price AS order_lines_unit_price
FROM (SELECT *, unnest(if(len(order_lines) > 0, order_lines, [NULL])) AS line FROM web_orders)
