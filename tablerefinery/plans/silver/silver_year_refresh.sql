WITH marked AS (
    SELECT *, landed_at >= TIMESTAMPTZ '2026-01-01 00:00:00+00' AS is_new FROM $typed_results
), keys AS (
    SELECT ano, bool_or(is_new) AS any_new, bool_and(is_new) AS all_new,
        first(is_new ORDER BY file_no, sheet_row) AS won_by_new
    FROM marked
    GROUP BY ano, co_municipio, no_tp_rede
)
SELECT
    ano,
    bool_or(any_new) AS rewritten,
    count(*) FILTER (NOT all_new) AS rows_before,
    count(*) AS rows_after,
    count(*) FILTER (won_by_new) AS rows_from_new
FROM keys
GROUP BY ano
