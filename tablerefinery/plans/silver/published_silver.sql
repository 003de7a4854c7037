-- Without ingested_at, which is the time of the run.
SELECT
    ano, co_uf, co_municipio, no_tp_rede, COLUMNS('^(pc|meta)_'), sg_uf, no_municipio, extras,
    _source_file, 'bronze/resultados_municipios' AS source, '1.0' AS version
FROM $silver_rows
