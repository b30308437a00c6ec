SELECT *, if(failed_loads = 0, 'SUCCESS', 'FAILED') AS status,
    row_number() OVER (ORDER BY start_time DESC, run_id DESC) AS recency
FROM (
    SELECT run_id, min(execution_time) AS start_time, max(execution_time) AS end_time, count(*) AS loads,
        count(*) FILTER (status != 'SUCCESS') AS failed_loads, sum(records_processed)::BIGINT AS records_processed
    FROM (SELECT DISTINCT * FROM load_log)
    GROUP BY run_id
)
