WITH pupils AS (
    SELECT p.*, s.regiao.id AS regiao_id
    FROM $pupil_silver_build AS p LEFT JOIN federal_states AS s ON s.id = p.co_uf
)
SELECT
    ano,
    CASE grouping(regiao_id, co_uf, co_municipio)
        WHEN 7 THEN 'country' WHEN 3 THEN 'region' WHEN 1 THEN 'state' ELSE 'municipality'
    END AS geo_level,
    regiao_id, co_uf, co_municipio, count(*) AS enrolled, count(*) FILTER (assessed) AS assessed_pupils,
    100 * sum(vl_peso * in_alfabetizado) FILTER (assessed) / sum(vl_peso) FILTER (assessed) AS rate,
    sum(vl_peso * vl_proficiencia) FILTER (assessed) / sum(vl_peso) FILTER (assessed) AS mean_score
FROM pupils
GROUP BY ano, ROLLUP (regiao_id, co_uf, co_municipio)
