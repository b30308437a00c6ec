SELECT run_id, job_name, source_name, execution_time AS error_time, error_message
FROM (SELECT DISTINCT * FROM load_log)
WHERE status = 'FAILED'
