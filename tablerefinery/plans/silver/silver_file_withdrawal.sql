WITH withdrawn AS (
    SELECT DISTINCT source_file AS name FROM municipal_results
    WHERE suffix(source_file, '.xlsx') AND source_file[:-6] || '_v2.xlsx' IN (SELECT source_file FROM municipal_results)
), remaining AS (
    SELECT * FROM $typed_results
    WHERE source_file NOT IN (FROM withdrawn)
    QUALIFY row_number() OVER (PARTITION BY ano, co_municipio, no_tp_rede ORDER BY file_no, sheet_row) = 1
), stored AS (
    SELECT ano, co_municipio, no_tp_rede, name AS withdrawn_file
    FROM $silver_rows LEFT JOIN withdrawn ON _source_file = name
)
SELECT
    stored.ano, stored.co_municipio, stored.no_tp_rede,
    CASE WHEN withdrawn_file IS NULL THEN 'kept' WHEN sheet_row IS NULL THEN 'deleted' ELSE 'replaced' END AS outcome,
    withdrawn_file, co_uf, COLUMNS('^(pc|meta)_'), source_file AS _source_file, sheet_row
FROM stored LEFT JOIN remaining
    ON stored.ano IS NOT DISTINCT FROM remaining.ano
    AND stored.co_municipio IS NOT DISTINCT FROM remaining.co_municipio
    AND stored.no_tp_rede IS NOT DISTINCT FROM remaining.no_tp_rede
