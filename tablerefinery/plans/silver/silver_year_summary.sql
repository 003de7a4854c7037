WITH silver AS $silver_rows
SELECT
    ano,
    count(*) AS qtd,
    (SELECT count(*) FROM municipal_results) AS rows_read,
    (SELECT count(*) FROM silver) AS total_rows,
    (SELECT count(DISTINCT ano) FROM silver) AS years_loaded
FROM silver
WHERE ano IS NOT NULL
GROUP BY ano
ORDER BY ano
