SELECT left(nome, -4) AS folder, nome, modified_at, size_bytes
FROM bronze_files
WHERE nome GLOB '*.[zZ][iI][pP]' AND left(nome, -4) NOT IN (SELECT e.folder FROM extracted_files AS e)
