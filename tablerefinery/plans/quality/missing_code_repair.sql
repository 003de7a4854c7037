-- DuckDB counts edits in bytes, which equal characters once the accents are gone from Latin names.
WITH uncoded AS (
    SELECT DISTINCT file_no, sheet_row, co_uf, lower(strip_accents(trim(no_municipio, $SPACE))) AS name
    FROM $typed_results
    WHERE coalesce(co_municipio, '') = '' AND trim(no_municipio, $SPACE) != ''
), nearest AS (
    SELECT
        file_no, sheet_row, co_municipio AS code,
        levenshtein(name, lower(strip_accents(trim(nome, $SPACE)))) AS edits
    FROM uncoded JOIN municipalities USING (co_uf)
    WHERE edits <= 1
    QUALIFY edits = min(edits) OVER (PARTITION BY file_no, sheet_row)
)
SELECT
    file_no,
    sheet_row,
    CASE count(code) WHEN 0 THEN 'unmatched' WHEN 1 THEN 'repaired' ELSE 'ambiguous' END AS outcome,
    CASE WHEN count(code) = 1 THEN min(code) END AS co_municipio,
    min(edits)::INTEGER AS distance,
    count(code) AS candidates
FROM uncoded LEFT JOIN nearest USING (file_no, sheet_row)
GROUP BY file_no, sheet_row
