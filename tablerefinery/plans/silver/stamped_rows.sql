-- Without ingested_at, which is the time of the run.
SELECT file_no, sheet_row, source_file, 'bronze/resultados_municipios' AS source, '1.0' AS version
FROM municipal_results
