SELECT * EXCLUDE (source_file), source_file AS _source_file
FROM $typed_results
QUALIFY row_number() OVER (PARTITION BY ano, co_municipio, no_tp_rede ORDER BY file_no, sheet_row) = 1
