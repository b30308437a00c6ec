SELECT
    seq,
    try_cast(regexp_extract(product_id, '^[[:space:]]*([+-]?\d+)[[:space:]]*$', 1) AS INT) AS product_id,
    nullif(product_name, '') AS product_name,
    nullif(category, '') AS category,
    nullif(sub_category, '') AS sub_category,
    nullif(brand, '') AS brand,
    try_cast(regexp_extract(cost_price,
        '^[[:space:]]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[[:space:]]*$', 1) AS DECIMAL(10,2)) AS cost_price,
    landed_at,
    raw_products AS delivered
FROM raw_products
