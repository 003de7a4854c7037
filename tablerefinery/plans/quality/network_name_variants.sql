SELECT
    no_tp_rede,
    first_value(no_tp_rede) OVER (
        PARTITION BY lower(strip_accents(no_tp_rede)) ORDER BY count(*) DESC, no_tp_rede
    ) AS usual_spelling,
    count(*) AS rows_read
FROM $typed_results
GROUP BY no_tp_rede
QUALIFY no_tp_rede != usual_spelling
