SELECT customer_id,
    count(*) AS version_count,
    count(*) FILTER (is_current) AS current_count,
    count(*) FILTER (effective_start < end_before) AS overlap_count,
    count(*) FILTER (effective_start > end_before) AS gap_count,
    count(*) FILTER (effective_end <= effective_start OR is_current != (effective_end IS NULL)) AS bad_count
FROM (
    SELECT *, lag(coalesce(effective_end, TIMESTAMP 'infinity'))
        OVER (PARTITION BY customer_id ORDER BY effective_start, effective_end NULLS LAST) AS end_before
    FROM customer_versions
)
GROUP BY customer_id
HAVING current_count != 1 OR overlap_count + gap_count + bad_count > 0
