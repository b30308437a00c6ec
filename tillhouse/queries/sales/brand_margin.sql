-- uses: fact_orders, dim_products
SELECT f.category, f.sub_category, f.brand,
    sum(sales_amount)::DECIMAL(33,2) AS total_revenue,
    sum(quantity * cost_price::DECIMAL(22,2))::DECIMAL(33,2) AS total_cost,
    (total_revenue - total_cost)::DECIMAL(33,2) AS margin,
    margin::DOUBLE / total_revenue::DOUBLE AS margin_rate,
    count(*) FILTER (unit_price < cost_price) AS loss_orders
FROM fact_orders f JOIN dim_products USING (product_id)
GROUP BY f.category, f.sub_category, f.brand
