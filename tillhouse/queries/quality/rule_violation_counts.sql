-- uses: rule_verdicts
WITH counted AS (
    SELECT rule_id, count(seq) FILTER (violated) AS violations, count(seq) FILTER (violated IS NULL) AS undecided
    FROM usable_rules LEFT JOIN rule_verdicts USING (rule_id)
    GROUP BY rule_id
)
SELECT rule_id, table_name, column_name, rule_name, if(violations IS NULL, 'skipped', 'applied') AS status,
    violations, undecided
FROM quality_rules LEFT JOIN counted USING (rule_id)
