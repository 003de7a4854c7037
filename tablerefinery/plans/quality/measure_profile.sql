WITH cells AS (
    SELECT ano, measure, value, CASE WHEN isfinite(value) THEN value END AS finite
    FROM $silver_rows UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS('^(pc|meta)_')))
)
SELECT
    ano, measure, count(*) AS row_count, count(*) - count(value) AS null_count,
    min(finite) AS min_value, max(finite) AS max_value, avg(finite) AS mean_value,
    median(finite) AS median_value, stddev_samp(finite) AS stddev_value
FROM cells
GROUP BY ano, measure
