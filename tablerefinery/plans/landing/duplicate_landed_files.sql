SELECT
    nome,
    first_value(nome) OVER (PARTITION BY content ORDER BY modified_at, nome) AS original,
    count(*) OVER (PARTITION BY content) AS copies,
    octet_length(content) AS content_bytes
FROM bronze_files
WHERE octet_length(content) > 0
QUALIFY copies > 1
