WITH cells AS (
    SELECT *, CASE WHEN regexp_full_match(cell, $NUMBER) THEN cell::DOUBLE END AS number
    FROM $extra_cells
    QUALIFY row_number() OVER (PARTITION BY file_no, sheet_row, header ORDER BY place) = 1
)
SELECT
    file_no, sheet_row, header, stored_type,
    CASE WHEN stored_type = 'bigint' AND number = floor(number) THEN try_cast(cell AS BIGINT) END AS long_value,
    CASE WHEN stored_type = 'double' THEN number END AS double_value,
    CASE WHEN stored_type = 'boolean' AND cell IN ('True', 'False') THEN cell = 'True' END AS bool_value,
    CASE WHEN stored_type = 'timestamp' THEN try_strptime(cell || '+00', '%Y-%m-%d %H:%M:%S%z') END AS time_value,
    CASE WHEN stored_type = 'string' THEN cell END AS text_value
FROM cells JOIN $mixed_type_profile USING (header)
