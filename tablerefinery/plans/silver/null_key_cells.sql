SELECT failures AS null_key_cells FROM $quality_report WHERE rule = 'completude_chaves'
