SELECT *, 1 AS input_no FROM municipal_results
UNION ALL BY NAME
SELECT *, 2 AS input_no FROM state_results
