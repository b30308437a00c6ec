SELECT 'orders' AS source_name,
    unnest(['order_id', 'customer_id', 'product_id', 'order_date', 'quantity', 'unit_price', 'store_code']) AS column_name
UNION ALL
SELECT 'products', unnest(['product_id', 'product_name', 'category', 'sub_category', 'brand', 'cost_price'])
UNION ALL
SELECT 'customers', unnest(['customer_id', 'first_name', 'last_name', 'email', 'phone', 'city', 'state', 'last_updated'])
