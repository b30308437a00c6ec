WITH numbered AS (
    SELECT source_name, execution_time, status = 'SUCCESS' AS succeeded,
        count(*) FILTER (status = 'SUCCESS') OVER (
            PARTITION BY source_name ORDER BY execution_time, status = 'SUCCESS' ROWS UNBOUNDED PRECEDING
        ) AS successes
    FROM (SELECT DISTINCT * FROM load_log)
), streaks AS (
    SELECT source_name, successes, count(*) AS attempts, count(*) FILTER (NOT succeeded) AS streak,
        max(execution_time) FILTER (succeeded) AS success_time
    FROM numbered
    GROUP BY source_name, successes
)
SELECT source_name, sum(attempts)::BIGINT AS loads, sum(streak)::BIGINT AS failures,
    max(success_time) AS last_success_time, max(streak) AS longest_streak, arg_max(streak, successes) AS current_streak
FROM streaks
GROUP BY source_name
