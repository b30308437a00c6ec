SELECT
    seq,
    try_cast(regexp_extract(customer_id, '^[[:space:]]*([+-]?\d+)[[:space:]]*$', 1) AS INT) AS customer_id,
    nullif(first_name, '') AS first_name,
    nullif(last_name, '') AS last_name,
    nullif(email, '') AS email,
    nullif(phone, '') AS phone,
    nullif(city, '') AS city,
    nullif(state, '') AS state,
    CASE WHEN t.day >= '0001' AND ('0' || t.hour)::INT < 24 AND ('0' || t.minute)::INT < 60 AND ('0' || t.second)::INT < 60
        THEN try_cast(t.day AS DATE)::TIMESTAMP
            + to_hours(('0' || t.hour)::INT) + to_minutes(('0' || t.minute)::INT) + to_seconds(('0' || t.second)::INT)
            + to_microseconds(rpad(t.fraction, 6, '0')::INT)
            - to_hours((t.sign || '0' || t.zone_hour)::INT) - to_minutes((t.sign || '0' || t.zone_minute)::INT)
    END AS last_updated,
    landed_at,
    delivered
FROM (
    SELECT *, raw_customers AS delivered,
        regexp_extract(
            last_updated,
            '^[[:space:]]*(\d{4}-\d\d?-\d\d?)(?:[ T](\d\d?):(\d\d?)(?::(\d\d?)(?:\.(\d+))?)?'
                || ' ?(?:Z|UTC|([+-])(\d\d)(?::?(\d\d))?)?)?[[:space:]]*$',
            ['day', 'hour', 'minute', 'second', 'fraction', 'sign', 'zone_hour', 'zone_minute']
        ) AS t
    FROM raw_customers
)
