-- Without n_near, the count of proximity matches.
WITH worded AS (
    SELECT doc_id, regexp_extract_all(folded, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words FROM $folded_documents
), items AS (
    WITH documents AS (SELECT item_id AS doc_id, text FROM benchmark)
    SELECT doc_id AS item_id, regexp_extract_all(folded, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM $folded_documents
), windows AS (
    SELECT DISTINCT item_id, words[first:first + 12] AS phrase
    FROM (SELECT *, unnest(range(1, greatest(len(words) - 11, 2))) AS first FROM items WHERE len(words) > 0)
), runs AS (
    SELECT doc_id, first, words[first:first + size - 1] AS phrase
    FROM (SELECT *, unnest(range(1, len(words) - size + 2)) AS first
          FROM worded, (SELECT DISTINCT len(phrase) AS size FROM windows))
), hits AS (
    SELECT doc_id, item_id::TEXT AS item, unnest(range(first, first + len(phrase))) AS position
    FROM runs JOIN windows USING (phrase)
)
SELECT
    doc_id,
    any_value(len(words)) AS n_words,
    count(DISTINCT position) AS n_hit,
    count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM worded LEFT JOIN hits USING (doc_id)
GROUP BY doc_id
