WITH cells AS (
    SELECT DISTINCT
        file_no, sheet_row, source_file, ano, co_municipio, no_tp_rede,
        CASE WHEN regexp_full_match(ano, $NUMBER) THEN ano::DOUBLE END AS year,
        CASE WHEN regexp_full_match(co_uf, $NUMBER) THEN co_uf::DOUBLE END AS state,
        nullif(trim(co_municipio, $SPACE), '') AS code,
        nullif(trim(no_tp_rede, $SPACE), '') AS network
    FROM municipal_results
), faults AS (
    SELECT *, CASE
        WHEN year != floor(year) OR state != floor(state) OR greatest(abs(year), abs(state)) >= 2 ** 63
            THEN 'bad_integer'
        WHEN year IS NULL AND code IS NULL AND network IS NULL THEN 'no_key'
        WHEN year IS NULL OR code IS NULL OR network IS NULL THEN 'incomplete_key'
    END AS fault
    FROM cells
)
SELECT
    file_no, sheet_row, source_file, coalesce(fault, 'duplicate_key') AS reason,
    ano AS raw_ano, co_municipio AS raw_co_municipio, no_tp_rede AS raw_no_tp_rede
FROM faults
QUALIFY fault IS NOT NULL
    OR row_number() OVER (PARTITION BY fault, year, code, network ORDER BY file_no, sheet_row) > 1
