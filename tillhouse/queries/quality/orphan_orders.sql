-- uses: fact_orders
SELECT order_id, customer_id, product_id,
    CASE WHEN product_id IN (SELECT product_id FROM silver_products) THEN 'ok'
        WHEN product_id IN (SELECT product_id FROM typed_products) THEN 'filtered' ELSE 'unknown'
    END AS product_status,
    CASE WHEN customer_id IN (SELECT customer_id FROM silver_customers) THEN 'ok'
        WHEN customer_id IN (SELECT customer_id FROM typed_customers) THEN 'filtered' ELSE 'unknown'
    END AS customer_status,
    (quantity * unit_price::DECIMAL(22,2))::DECIMAL(22,2) AS lost_amount
FROM silver_orders ANTI JOIN fact_orders USING (order_id)
