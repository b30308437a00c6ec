-- uses: delivered_values
WITH records AS (
    SELECT source_name, seq,
        max(converted) FILTER (is_key)::BIGINT AS key_value,
        count(*) FILTER (is_key) AS copies,
        list_sort(list(DISTINCT [column_name, coalesce(raw_text, '')]) FILTER (NOT is_key)) AS variant
    FROM (SELECT *, column_name = rtrim(source_name, 's') || '_id' AS is_key FROM delivered_values)
    GROUP BY source_name, seq
)
SELECT source_name, key_value, sum(copies)::BIGINT AS row_count, count(*) AS record_count,
    count(DISTINCT variant) AS variant_count, min(seq) AS first_seq, max(seq) AS last_seq
FROM records
WHERE key_value IS NOT NULL
GROUP BY source_name, key_value
HAVING row_count > 1
