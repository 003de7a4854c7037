WITH latest AS (
    SELECT * FROM pupil_results QUALIFY row_number() OVER (PARTITION BY ano, id_aluno ORDER BY record_no DESC) = 1
)
SELECT
    kept.ano, kept.co_uf, count(*) AS pupils,
    count(*) FILTER (kept.record_no != latest.record_no) AS resent,
    count(*) FILTER (kept.vl_proficiencia IS DISTINCT FROM latest.vl_proficiencia) AS score_changed,
    count(*) FILTER (kept.in_alfabetizado = 0 AND latest.in_alfabetizado = 1) AS became_literate,
    count(*) FILTER (kept.in_alfabetizado = 1 AND latest.in_alfabetizado = 0) AS became_illiterate
FROM $pupil_silver_build AS kept JOIN latest USING (ano, id_aluno)
GROUP BY kept.ano, kept.co_uf
