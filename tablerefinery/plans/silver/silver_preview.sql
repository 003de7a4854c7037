SELECT file_no, sheet_row, _source_file, ano, co_uf, co_municipio, no_tp_rede, COLUMNS('^(pc|meta)_')
FROM $silver_rows
ORDER BY file_no, sheet_row
LIMIT 20
