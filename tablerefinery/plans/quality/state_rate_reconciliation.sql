WITH states AS (
    SELECT ano, co_uf, no_tp_rede, pc_aluno_alfabetizado AS state_rate
    FROM $state_silver_build
    WHERE ano IS NOT NULL AND no_tp_rede != '' AND pc_aluno_alfabetizado BETWEEN 0 AND 100
)
SELECT
    ano, co_uf, no_tp_rede, state_rate, count(rate) AS municipal_rows,
    min(rate) AS min_rate, max(rate) AS max_rate, avg(rate) AS mean_rate,
    CASE
        WHEN state_rate IS NULL THEN 'no_state_row'
        WHEN municipal_rows = 0 THEN 'no_municipal_rows'
        WHEN state_rate BETWEEN min_rate AND max_rate THEN 'inside'
        ELSE 'outside'
    END AS verdict
FROM states FULL JOIN $rated_results USING (ano, co_uf, no_tp_rede)
WHERE co_uf IS NOT NULL
GROUP BY ano, co_uf, no_tp_rede, state_rate
