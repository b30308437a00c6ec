-- uses: fact_orders, published_fact_orders
SELECT if(order_id IN (SELECT order_id FROM published_fact_orders), 'update', 'insert') AS change_type, *
FROM (SELECT * FROM fact_orders EXCEPT SELECT * FROM published_fact_orders)
UNION ALL
SELECT 'delete', * FROM published_fact_orders ANTI JOIN fact_orders USING (order_id)
