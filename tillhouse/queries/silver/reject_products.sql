-- uses: surviving_products
SELECT product_id, product_name, category, sub_category, brand, cost_price, seq,
    true AS is_rejected, 'cost_price <= 0' AS reject_reason
FROM surviving_products
WHERE complete AND cost_price <= 0
