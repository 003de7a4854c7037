SELECT count(DISTINCT ano) AS years FROM $silver_rows
