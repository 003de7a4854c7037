-- Without ingested_at, which is the time of the run.
SELECT
    ano, co_uf, no_tp_rede, sg_uf, COLUMNS('^(pc|meta)_'),
    source_file AS _source_file, 'bronze/resultados_ufs' AS source, '1.0' AS version
FROM $typed_state_results
QUALIFY row_number() OVER (PARTITION BY ano, co_uf, no_tp_rede ORDER BY file_no, sheet_row) = 1
