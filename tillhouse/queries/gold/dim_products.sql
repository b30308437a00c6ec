-- uses: silver_products
SELECT product_id, product_name, category, sub_category, brand, cost_price
FROM silver_products
