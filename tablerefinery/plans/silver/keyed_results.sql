SELECT * FROM $typed_results WHERE ano IS NOT NULL AND co_municipio != '' AND no_tp_rede != ''
