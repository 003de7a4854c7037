SELECT ano, co_municipio, no_tp_rede, _source_file, file_no, sheet_row FROM $silver_rows
