SELECT nome, min(entry_no) AS file_no
FROM source_manifest
WHERE nome GLOB 'resultados_municipios_*.xlsx'
GROUP BY nome
