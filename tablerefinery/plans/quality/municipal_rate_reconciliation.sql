WITH pupils AS (
    SELECT
        ano, co_municipio, no_tp_rede, count(*) AS enrolled,
        100 * avg(assessed::INTEGER) AS pupil_participation,
        100 * sum(vl_peso * in_alfabetizado) FILTER (assessed) / sum(vl_peso) FILTER (assessed) AS pupil_rate
    FROM $pupil_silver_build
    WHERE co_municipio IS NOT NULL AND no_tp_rede IS NOT NULL
    GROUP BY ALL
)
SELECT
    pupils.*,
    file_no IS NOT NULL AS published,
    pc_aluno_alfabetizado AS published_rate,
    pc_avaliados_lp AS published_participation,
    if(abs(published_rate - pupil_rate) <= 1e-9, 0, published_rate - pupil_rate) AS rate_gap
FROM pupils LEFT JOIN $silver_rows USING (ano, co_municipio, no_tp_rede)
