SELECT
    ano, co_municipio, count(*) AS enrolled, count(*) FILTER (assessed) AS assessed_pupils,
    100 * sum(vl_peso * in_alfabetizado) FILTER (assessed) / sum(vl_peso) FILTER (assessed) AS rate
FROM $pupil_silver_build
GROUP BY ano, co_municipio
