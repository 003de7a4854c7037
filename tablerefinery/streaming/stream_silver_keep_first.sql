SELECT
    ano, co_uf, co_municipio, no_tp_rede, COLUMNS('^(pc|meta)_'), file_no, sheet_row,
    count(*) OVER same_key AS rows_seen, max(landed_at) OVER same_key AS last_landed_at
FROM $typed_results
WINDOW same_key AS (PARTITION BY ano, co_municipio, no_tp_rede)
QUALIFY row_number() OVER (same_key ORDER BY file_no, sheet_row) = 1
