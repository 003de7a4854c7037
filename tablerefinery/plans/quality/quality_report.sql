-- Without run_at, which is the time of the run.
WITH counters AS (
    SELECT
        count(DISTINCT (ano, co_municipio, no_tp_rede)) AS records_checked,
        3 * count(*) - count(ano) - count(co_municipio) - count(no_tp_rede) AS completude_chaves,
        count(*) - records_checked AS unicidade_chave
    FROM $typed_results
)
SELECT
    'silver.indicador_municipio' AS table_name, rule, if(failures = 0, 'PASS', 'FAIL') AS status,
    records_checked, failures
FROM counters UNPIVOT (failures FOR rule IN (completude_chaves, unicidade_chave))
