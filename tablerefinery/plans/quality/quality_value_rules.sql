-- Without run_at, which is the time of the run. A verdict is null where its rule does not apply.
WITH silver AS (
    SELECT
        co_municipio, co_uf, list_value(*COLUMNS('^(pc|meta)_')) AS measures,
        [target FOR target IN measures[2:8] IF target IS NOT NULL] AS targets
    FROM $silver_rows
), verdicts AS (
    SELECT
        (list_min(measures) < 0 OR list_max(measures) > 100) IS TRUE AS faixa_percentual,
        targets != list_sort(targets) AS metas_crescentes,
        CASE WHEN s.co_municipio != '' THEN m.co_municipio IS NULL END AS municipio_conhecido,
        s.co_uf != m.co_uf AS uf_consistente
    FROM silver AS s LEFT JOIN municipalities AS m ON s.co_municipio = m.co_municipio
)
SELECT
    'silver.indicador_municipio' AS table_name,
    rule,
    if(bool_or(broken), 'FAIL', 'PASS') AS status,
    count(broken) AS records_checked,
    count(*) FILTER (broken) AS failures
FROM (FROM verdicts UNION ALL SELECT NULL, NULL, NULL, NULL)
UNPIVOT INCLUDE NULLS (broken FOR rule IN (COLUMNS(*)))
GROUP BY rule
