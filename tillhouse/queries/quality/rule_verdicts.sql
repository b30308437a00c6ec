-- uses: delivered_values, usable_rules
SELECT rule_id, source_name, seq,
    CASE rule_name
        WHEN 'greater_than' THEN try_cast(converted AS DOUBLE) <= threshold
        WHEN 'range' THEN try_cast(converted AS DOUBLE) NOT BETWEEN low AND high
        WHEN 'valid_phone' THEN raw_text IS NULL OR NOT regexp_full_match(raw_text, '\d{10}')
        WHEN 'date_format' THEN try_cast(raw_text AS DATE) IS NULL OR raw_text < '0001'
            OR NOT regexp_full_match(raw_text, '\d{4}-\d\d-\d\d')
        ELSE converted IS NULL
    END AS violated
FROM usable_rules r JOIN delivered_values v ON v.source_name = r.table_name AND v.column_name = r.column_name
