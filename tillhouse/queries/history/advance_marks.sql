-- uses: silver_customers
WITH timed AS (
    SELECT 'orders' AS feed, landed_at AS moment FROM raw_orders
    UNION ALL SELECT 'products', landed_at FROM raw_products
    UNION ALL SELECT 'customers', last_updated FROM silver_customers
    UNION ALL SELECT 'exchange_rates', landed_at FROM raw_exchange_rates
), old AS (
    SELECT source_name, max(watermark_value) AS old_mark
    FROM (VALUES ('orders'), ('products'), ('customers'), ('exchange_rates')) AS feeds (source_name)
    LEFT JOIN source_marks USING (source_name)
    GROUP BY source_name
)
SELECT source_name, old_mark, count(feed) AS increment_rows, coalesce(max(moment), old_mark) AS new_mark
FROM old LEFT JOIN timed ON feed = source_name AND (old_mark IS NULL OR moment > old_mark)
GROUP BY source_name, old_mark
