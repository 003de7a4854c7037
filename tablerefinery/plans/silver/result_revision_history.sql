WITH landings AS (
    SELECT ano, co_municipio, no_tp_rede, pc_aluno_alfabetizado AS rate, source_file, landed_at
    FROM $keyed_results
    QUALIFY row_number() OVER (
        PARTITION BY ano, co_municipio, no_tp_rede, landed_at ORDER BY file_no, sheet_row
    ) = 1
), starts AS (
    SELECT *
    FROM landings
    WINDOW history AS (PARTITION BY ano, co_municipio, no_tp_rede ORDER BY landed_at)
    QUALIFY row_number() OVER history = 1 OR rate IS DISTINCT FROM lag(rate) OVER history
)
SELECT
    ano, co_municipio, no_tp_rede, (row_number() OVER versions)::INTEGER AS version_no, rate, source_file,
    landed_at AS valid_from, lead(landed_at) OVER versions AS valid_to
FROM starts
WINDOW versions AS (PARTITION BY ano, co_municipio, no_tp_rede ORDER BY landed_at)
