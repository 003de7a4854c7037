WITH keyed AS (
    SELECT *, list_value(co_uf, *COLUMNS('^(pc|meta)_')) AS figures FROM $keyed_results
), stored AS (
    SELECT DISTINCT ON (ano, co_municipio, no_tp_rede) ano, co_municipio, no_tp_rede, figures AS stored_figures
    FROM keyed
    WHERE landed_at < TIMESTAMPTZ '2026-01-01 00:00:00+00'
    ORDER BY landed_at DESC, file_no DESC, sheet_row DESC
), latest AS (
    SELECT DISTINCT ON (ano, co_municipio, no_tp_rede) *
    FROM keyed
    ORDER BY landed_at DESC, file_no DESC, sheet_row DESC
)
SELECT
    ano, co_uf, co_municipio, no_tp_rede, COLUMNS('^(pc|meta)_'), source_file, landed_at,
    CASE
        WHEN stored_figures IS NULL THEN 'inserted'
        WHEN figures IS DISTINCT FROM stored_figures THEN 'updated'
        ELSE 'unchanged'
    END AS outcome
FROM latest LEFT JOIN stored USING (ano, co_municipio, no_tp_rede)
