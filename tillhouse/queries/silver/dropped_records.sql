-- uses: silver_orders, silver_products, silver_customers, reject_orders, reject_products, reject_customers
SELECT 'orders' AS source_name, seq, if(complete, 'undecided', 'required') AS cause,
    CASE WHEN order_id IS NULL THEN 'order_id' WHEN customer_id IS NULL THEN 'customer_id'
        WHEN product_id IS NULL THEN 'product_id' WHEN order_date IS NULL THEN 'order_date'
        WHEN quantity IS NULL THEN 'quantity' ELSE 'unit_price'
    END AS column_name
FROM surviving_orders ANTI JOIN silver_orders USING (seq) ANTI JOIN reject_orders USING (seq)
UNION ALL
SELECT 'products', seq, if(complete, 'undecided', 'required'),
    CASE WHEN category IS NULL THEN 'category' WHEN sub_category IS NULL THEN 'sub_category'
        WHEN brand IS NULL THEN 'brand' ELSE 'cost_price'
    END
FROM surviving_products ANTI JOIN silver_products USING (seq) ANTI JOIN reject_products USING (seq)
UNION ALL
SELECT 'customers', seq, 'required', if(city IS NULL, 'city', 'state')
FROM surviving_customers ANTI JOIN silver_customers USING (seq) ANTI JOIN reject_customers USING (seq)
