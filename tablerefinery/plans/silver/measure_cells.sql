SELECT
    file_no, sheet_row, COLUMNS('^(?:pc|meta)_.*') AS "raw_\0",
    CASE WHEN regexp_full_match(COLUMNS('^(pc|meta)_'), $NUMBER) THEN COLUMNS('^(pc|meta)_')::DOUBLE END
FROM municipal_results
