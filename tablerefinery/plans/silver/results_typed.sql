SELECT file_no, sheet_row, source_file, ano, co_uf, co_municipio, no_tp_rede, COLUMNS('^(pc|meta)_')
FROM $typed_results
