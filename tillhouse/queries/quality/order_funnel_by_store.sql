-- uses: fact_orders, reject_orders
SELECT store_code, count(*) AS input_rows,
    count(*) FILTER (fate = 'duplicate') AS duplicate_rows,
    count(*) FILTER (fate = 'dropped') AS dropped_rows,
    count(*) FILTER (fate = 'rejected') AS rejected_rows,
    count(*) FILTER (fate = 'orphan') AS orphan_rows,
    count(*) FILTER (fate = 'fact') AS fact_rows
FROM (
    SELECT store_code,
        CASE WHEN row_number() OVER (PARTITION BY order_id ORDER BY seq) > 1 THEN 'duplicate'
            WHEN order_id IN (SELECT order_id FROM fact_orders) THEN 'fact'
            WHEN order_id IN (SELECT order_id FROM silver_orders) THEN 'orphan'
            WHEN order_id IN (SELECT order_id FROM reject_orders) THEN 'rejected'
            ELSE 'dropped'
        END AS fate
    FROM typed_orders
)
GROUP BY store_code
