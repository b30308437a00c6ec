SELECT 'source_config' AS table_name, count(*) AS row_count FROM (SELECT DISTINCT * FROM source_config)
UNION ALL SELECT 'schema_registry', count(*) FROM (SELECT DISTINCT * FROM schema_registry)
UNION ALL SELECT 'quality_rules', count(*) FROM (SELECT DISTINCT * FROM quality_rules)
UNION ALL SELECT 'source_marks', count(DISTINCT source_name) FROM source_config
UNION ALL SELECT unnest(['load_log', 'run_audit', 'error_log']), 0
