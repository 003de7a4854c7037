WITH counters AS (
    SELECT
        make_timestamp(epoch_us(landed_at))::DATE AS landing_day,
        count(DISTINCT (ano, co_municipio, no_tp_rede)) AS records_checked,
        3 * count(*) - count(ano) - count(co_municipio) - count(no_tp_rede) AS completude_chaves,
        count(*) - records_checked AS unicidade_chave
    FROM $typed_results
    GROUP BY landing_day
)
SELECT landing_day, rule, if(failures = 0, 'PASS', 'FAIL') AS status, records_checked, failures
FROM counters UNPIVOT (failures FOR rule IN (completude_chaves, unicidade_chave))
