SELECT failures AS surplus_rows FROM $quality_report WHERE rule = 'unicidade_chave'
