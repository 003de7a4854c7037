WITH cells AS (
    SELECT DISTINCT file_no, sheet_row, measure, ano, co_municipio, no_tp_rede, source_file, value
    FROM $keyed_results UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS('^(pc|meta)_')))
)
SELECT
    file_no, sheet_row, measure, ano, co_municipio, no_tp_rede,
    first_value(source_file) OVER same_cell AS kept_file, source_file AS dropped_file,
    first_value(value) OVER same_cell AS kept_value, value AS dropped_value
FROM cells
WINDOW same_cell AS (PARTITION BY ano, co_municipio, no_tp_rede, measure ORDER BY file_no, sheet_row)
QUALIFY value IS NOT NULL AND value IS DISTINCT FROM kept_value
