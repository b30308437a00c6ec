SELECT
    seq,
    try_cast(regexp_extract(order_id, '^[[:space:]]*([+-]?\d+)[[:space:]]*$', 1) AS BIGINT) AS order_id,
    try_cast(regexp_extract(customer_id, '^[[:space:]]*([+-]?\d+)[[:space:]]*$', 1) AS INT) AS customer_id,
    try_cast(regexp_extract(product_id, '^[[:space:]]*([+-]?\d+)[[:space:]]*$', 1) AS INT) AS product_id,
    CASE WHEN NOT starts_with(day_text, '0000')
        THEN try_cast(array_to_string(string_split(day_text || '-1-1', '-')[1:3], '-') AS DATE)
    END AS order_date,
    try_cast(regexp_extract(quantity, '^[[:space:]]*([+-]?\d+)[[:space:]]*$', 1) AS INT) AS quantity,
    try_cast(regexp_extract(unit_price,
        '^[[:space:]]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[[:space:]]*$', 1) AS DECIMAL(10,2)) AS unit_price,
    nullif(store_code, '') AS store_code,
    landed_at,
    delivered
FROM (
    SELECT *, raw_orders AS delivered,
        CASE WHEN regexp_full_match(order_date, '(?s)[[:space:]]*\d{4}(-\d\d?(-\d\d?([ T].*)?)?)?[[:space:]]*')
            THEN regexp_extract(order_date, '[\d-]+')
        END AS day_text
    FROM raw_orders
)
