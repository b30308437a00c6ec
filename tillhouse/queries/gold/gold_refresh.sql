-- uses: dim_products, fact_orders, daily_sales_summary, category_performance, city_revenue_summary
SELECT table_name, row_count, total_orders::BIGINT AS total_orders, total_quantity::BIGINT AS total_quantity,
    total_revenue::DECIMAL(33,2) AS total_revenue
FROM (
    SELECT 'dim_products', count(*), NULL, NULL, NULL FROM dim_products
    UNION ALL
    SELECT 'fact_orders', count(*), count(*), coalesce(sum(quantity), 0), coalesce(sum(sales_amount), 0)
    FROM fact_orders
    UNION ALL
    SELECT 'daily_sales_summary', count(*), coalesce(sum(total_orders), 0), NULL, coalesce(sum(total_revenue), 0)
    FROM daily_sales_summary
    UNION ALL
    SELECT 'category_performance', count(*), NULL, coalesce(sum(total_quantity), 0), coalesce(sum(total_revenue), 0)
    FROM category_performance
    UNION ALL
    SELECT 'city_revenue_summary', count(*), coalesce(sum(total_orders), 0), NULL, coalesce(sum(revenue), 0)
    FROM city_revenue_summary
) AS measured (table_name, row_count, total_orders, total_quantity, total_revenue)
