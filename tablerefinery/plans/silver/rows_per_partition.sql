SELECT ano, count(*) AS count FROM $silver_rows GROUP BY ano
