WITH rated AS (
    SELECT *, CASE WHEN ano >= 2024 THEN [
        meta_final_2024, meta_final_2025, meta_final_2026, meta_final_2027,
        meta_final_2028, meta_final_2029, meta_final_2030
    ][ano - 2023] END AS own_target
    FROM $silver_rows
    WHERE ano IS NOT NULL AND co_municipio != '' AND no_tp_rede != '' AND pc_aluno_alfabetizado BETWEEN 0 AND 100
)
SELECT
    ano, co_municipio, no_tp_rede, co_uf, pc_aluno_alfabetizado AS rate,
    CASE WHEN own_target BETWEEN 0 AND 100 THEN own_target END AS target,
    CASE WHEN meta_final_2030 BETWEEN 0 AND 100 THEN meta_final_2030 END AS final_target
FROM rated
