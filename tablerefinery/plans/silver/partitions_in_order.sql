SELECT * FROM $rows_per_partition ORDER BY ano NULLS FIRST
