WITH earlier_rows AS (
    SELECT * FROM municipal_results WHERE landed_at < TIMESTAMPTZ '2026-01-01 00:00:00+00'
), earlier_types AS (
    WITH municipal_results AS (FROM earlier_rows)
    SELECT header, stored_type AS type_before FROM $mixed_type_profile
)
SELECT
    ano, co_municipio, no_tp_rede, header, type_before, stored_type,
    long_value, double_value, bool_value, time_value, text_value
FROM $silver_rows
JOIN $mixed_columns_to_text USING (file_no, sheet_row)
LEFT JOIN earlier_types USING (header)
WHERE coalesce(long_value::TEXT, double_value::TEXT, bool_value::TEXT, time_value::TEXT, text_value) IS NOT NULL
