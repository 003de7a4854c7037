WITH listed AS (SELECT nome, count(*) AS entries, arg_min(url, entry_no) AS url FROM source_manifest GROUP BY nome)
SELECT
    nome,
    CASE WHEN size_bytes IS NULL THEN 'missing' WHEN entries IS NULL THEN 'unlisted' ELSE 'landed' END AS status,
    coalesce(entries, 0) AS entries,
    url,
    size_bytes,
    entries IS NOT NULL AND nome GLOB 'resultados_municipios_*.xlsx' AS silver_input,
    nome IN (SELECT nome FROM $pending_archives) AS pending_archive
FROM listed FULL JOIN bronze_files USING (nome)
