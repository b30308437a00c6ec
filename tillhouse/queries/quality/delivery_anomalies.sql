WITH RECURSIVE landings AS (
    SELECT 'orders' AS source_name, landed_at::DATE AS landing_date, seq FROM raw_orders
    UNION ALL SELECT 'products', landed_at::DATE, seq FROM raw_products
    UNION ALL SELECT 'customers', landed_at::DATE, seq FROM raw_customers
    UNION ALL SELECT 'exchange_rates', landed_at::DATE, seq FROM raw_exchange_rates
), calendar AS (
    SELECT source_name,
        unnest(generate_series(min(landing_date), (SELECT max(landing_date) FROM landings), INTERVAL 1 DAY))::DATE
            AS landing_date
    FROM landings
    GROUP BY source_name
), daily AS (
    SELECT source_name, landing_date, count(seq) AS records
    FROM calendar LEFT JOIN landings USING (source_name, landing_date)
    GROUP BY source_name, landing_date
), judged AS (
    SELECT source_name, landing_date, records, []::BIGINT[] AS usual, false AS is_anomalous
    FROM (FROM daily QUALIFY landing_date - min(landing_date) OVER (PARTITION BY source_name) < 7)
    UNION ALL
    SELECT *,
        len(usual) = 4 AND (3 * records < list_min(usual) OR (list_max(usual) > 0 AND records > 3 * list_max(usual)))
    FROM (
        SELECT d.*, if(j.is_anomalous, j.usual, list_prepend(j.records, j.usual)[:4]) AS usual
        FROM judged j JOIN daily d ON d.source_name = j.source_name AND d.landing_date = j.landing_date + 7
    )
)
SELECT source_name, landing_date, records, list_min(usual) AS usual_min, list_max(usual) AS usual_max,
    CASE WHEN records = 0 THEN 'missing' WHEN records < usual_min THEN 'low' ELSE 'high' END AS anomaly
FROM judged
WHERE is_anomalous
