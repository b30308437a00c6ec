-- uses: surviving_products
SELECT product_id, product_name, category, sub_category, brand, cost_price, seq
FROM surviving_products
WHERE complete AND cost_price > 0
