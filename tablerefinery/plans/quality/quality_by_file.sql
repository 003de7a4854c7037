WITH placed AS (
    SELECT *, row_number() OVER (PARTITION BY ano, co_municipio, no_tp_rede ORDER BY file_no, sheet_row) AS place
    FROM $typed_results
)
SELECT
    source_file,
    count(*) AS rows_read,
    3 * count(*) - count(ano) - count(co_municipio) - count(no_tp_rede) AS null_key_cells,
    count(*) - count(DISTINCT (ano, co_municipio, no_tp_rede)) AS repeats_within,
    count(*) FILTER (place = 1) AS rows_kept,
    rows_read - repeats_within - rows_kept AS lost_to_other_files
FROM placed
GROUP BY source_file
