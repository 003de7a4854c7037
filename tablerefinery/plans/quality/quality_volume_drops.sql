SELECT
    table_name, rule, run_at, status, records_checked,
    lag(records_checked) OVER (PARTITION BY table_name, rule ORDER BY run_at) AS records_before
FROM (SELECT DISTINCT * FROM dq_history)
QUALIFY records_checked < 0.8 * records_before
