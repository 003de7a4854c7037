WITH schools AS (
    SELECT
        ano, id_escola, count(*) AS enrolled, count(*) FILTER (assessed) AS assessed_pupils,
        sum(vl_peso) FILTER (assessed) ** 2 / sum(vl_peso ** 2) FILTER (assessed) AS n,
        sum(vl_peso * in_alfabetizado) FILTER (assessed) / sum(vl_peso) FILTER (assessed) AS p,
        1.96 * sqrt(1.96 ** 2 + 4 * n * p * (1 - p)) AS margin
    FROM $pupil_silver_build
    WHERE id_escola IS NOT NULL
    GROUP BY ano, id_escola
)
SELECT
    ano, id_escola, enrolled, assessed_pupils, n AS effective_pupils, 100 * p AS rate,
    50 * (2 * n * p + 1.96 ** 2 - margin) / (n + 1.96 ** 2) AS rate_low,
    50 * (2 * n * p + 1.96 ** 2 + margin) / (n + 1.96 ** 2) AS rate_high
FROM schools
