WITH marked AS (SELECT *, landed_at >= TIMESTAMPTZ '2026-01-01 00:00:00+00' AS is_new FROM $typed_results)
SELECT
    ano, co_uf, co_municipio, no_tp_rede, COLUMNS('^(pc|meta)_'), file_no, sheet_row,
    CASE WHEN bool_and(is_new) OVER same_key THEN 'inserted' WHEN is_new THEN 'replaced' ELSE 'kept' END AS outcome
FROM marked
WINDOW same_key AS (PARTITION BY ano, co_municipio, no_tp_rede)
QUALIFY row_number() OVER (same_key ORDER BY file_no, sheet_row) = 1
