SELECT ano, count(*) AS qtd FROM $silver_rows WHERE ano IS NOT NULL GROUP BY ano ORDER BY ano
