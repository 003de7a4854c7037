-- Without run_at, which is the time of the run.
WITH keys AS (
    SELECT 'silver.indicador_municipio' AS table_name, [ano::VARCHAR, co_municipio, no_tp_rede] AS cells
    FROM $typed_results
    UNION ALL
    SELECT 'silver.indicador_uf', [ano::VARCHAR, co_uf::VARCHAR, no_tp_rede] FROM $typed_state_results
    UNION ALL
    SELECT 'silver.nivel_socioeconomico', [trim(cell, $SPACE) FOR cell IN [co_municipio, no_tp_rede, localizacao]]
    FROM socio_levels
    UNION ALL
    SELECT unnest(['silver.indicador_municipio', 'silver.indicador_uf', 'silver.nivel_socioeconomico']), NULL
), counters AS (
    SELECT
        table_name,
        count(DISTINCT cells) AS records_checked,
        coalesce(sum(3 - list_count(cells)), 0)::BIGINT AS completude_chaves,
        count(cells) - records_checked AS unicidade_chave
    FROM keys
    GROUP BY table_name
)
SELECT table_name, rule, if(failures = 0, 'PASS', 'FAIL') AS status, records_checked, failures
FROM counters UNPIVOT (failures FOR rule IN (completude_chaves, unicidade_chave))
