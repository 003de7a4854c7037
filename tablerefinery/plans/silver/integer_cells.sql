SELECT file_no, sheet_row, raw.ano AS raw_ano, raw.co_uf AS raw_co_uf, typed.ano, typed.co_uf
FROM municipal_results AS raw JOIN (SELECT DISTINCT * FROM $typed_results) AS typed USING (file_no, sheet_row)
