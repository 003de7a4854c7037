SELECT
    ano::BIGINT AS ano, id_aluno, co_uf, nullif(trim(co_municipio, $SPACE), '') AS co_municipio,
    id_escola, nullif(trim(no_tp_rede, $SPACE), '') AS no_tp_rede,
    in_presenca, vl_peso, vl_proficiencia, in_alfabetizado, record_no,
    (in_presenca = 1 AND in_alfabetizado IN (0, 1) AND isfinite(vl_proficiencia)
        AND isfinite(vl_peso) AND vl_peso > 0) IS TRUE AS assessed
FROM pupil_results
WHERE ano IS NOT NULL AND id_aluno IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ano, id_aluno ORDER BY record_no) = 1
