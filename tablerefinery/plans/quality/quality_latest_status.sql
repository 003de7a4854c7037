SELECT
    *,
    records_checked - lag(records_checked) OVER so_far AS records_change,
    failures - lag(failures) OVER so_far AS failures_change,
    count(*) OVER so_far AS runs,
    avg((status = 'PASS')::INTEGER) OVER so_far AS pass_share,
    max(run_at) FILTER (status = 'PASS') OVER so_far AS last_pass_at
FROM (SELECT DISTINCT * FROM dq_history)
WINDOW so_far AS (PARTITION BY table_name, rule ORDER BY run_at)
QUALIFY lead(run_at) OVER so_far IS NULL
