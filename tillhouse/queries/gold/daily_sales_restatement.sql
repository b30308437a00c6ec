-- uses: fact_orders, published_fact_orders
SELECT order_date,
    count(*) FILTER (NOT is_new) AS old_orders,
    count(*) FILTER (is_new) AS new_orders,
    sum(if(is_new, 0, sales_amount))::DECIMAL(33,2) AS old_revenue,
    sum(if(is_new, sales_amount, 0))::DECIMAL(33,2) AS new_revenue,
    (new_revenue - old_revenue)::DECIMAL(33,2) AS revenue_change
FROM (SELECT *, true AS is_new FROM fact_orders UNION ALL SELECT *, false FROM published_fact_orders)
GROUP BY order_date
HAVING old_orders != new_orders OR old_revenue != new_revenue
