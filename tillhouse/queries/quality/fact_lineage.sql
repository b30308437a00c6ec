-- uses: fact_orders
SELECT f.order_id, o.seq AS order_seq, p.seq AS product_seq, c.seq AS customer_seq,
    o.landed_at AS order_landed_at, p.landed_at AS product_landed_at, c.landed_at AS customer_landed_at
FROM fact_orders f
JOIN surviving_orders o ON o.order_id = f.order_id
JOIN surviving_products p ON p.product_id = f.product_id
JOIN surviving_customers c ON c.customer_id = f.customer_id
