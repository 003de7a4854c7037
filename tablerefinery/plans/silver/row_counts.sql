SELECT (SELECT count(*) FROM municipal_results) AS rows_read, count(*) AS rows_kept FROM $silver_rows
