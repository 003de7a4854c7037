WITH runs AS (
    SELECT
        *,
        lead(run_at) OVER (PARTITION BY table_name, rule ORDER BY run_at) AS next_run_at,
        row_number() OVER (PARTITION BY table_name, rule ORDER BY run_at)
            - row_number() OVER (PARTITION BY table_name, rule, status ORDER BY run_at) AS streak
    FROM (SELECT DISTINCT * FROM dq_history)
)
SELECT
    table_name, rule, min(run_at) AS started_at, max(run_at) AS last_failed_at, count(*) AS failed_runs,
    max(failures) AS peak_failures, last(next_run_at ORDER BY run_at) AS recovered_at
FROM runs
WHERE status = 'FAIL'
GROUP BY table_name, rule, streak
