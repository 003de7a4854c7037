WITH weighed AS (
    SELECT
        *,
        sum(vl_peso::DECIMAL(37, 4)) OVER (PARTITION BY ano, co_municipio ORDER BY vl_proficiencia) AS reached,
        sum(vl_peso::DECIMAL(37, 4)) OVER (PARTITION BY ano, co_municipio) AS whole
    FROM $pupil_silver_build
    WHERE assessed AND co_municipio IS NOT NULL
)
SELECT
    ano, co_municipio, count(*) AS pupils, count(DISTINCT id_escola) AS schools,
    min(vl_proficiencia) FILTER (10 * reached >= whole) AS p10,
    min(vl_proficiencia) FILTER (2 * reached >= whole) AS p50,
    min(vl_proficiencia) FILTER (10 * reached >= 9 * whole) AS p90
FROM weighed
GROUP BY ano, co_municipio
