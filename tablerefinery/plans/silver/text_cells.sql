SELECT
    file_no, sheet_row, co_municipio AS raw_co_municipio, no_tp_rede AS raw_no_tp_rede,
    trim(co_municipio, $SPACE) AS co_municipio, trim(no_tp_rede, $SPACE) AS no_tp_rede
FROM municipal_results
