-- By brute force: every two documents that share a shingle are compared.
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(folded, '[^\x20\x09-\x0D]+') AS words FROM $folded_documents
), shingles AS (
    SELECT DISTINCT doc_id, words[first:first + 1] AS shingle
    FROM (SELECT *, unnest(range(1, greatest(len(words), 2))) AS first FROM worded WHERE len(words) > 0)
), sizes AS (
    SELECT doc_id, count(shingle) AS size FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS size FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL
), links AS (
    SELECT a, b FROM shared JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * shared.size >= 80 * (x.size + y.size - shared.size)
), reach AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION
    SELECT doc_id, b FROM reach JOIN links ON a = other
)
SELECT doc_id, size AS n_shingles, min(other) AS component_id, min(other) = doc_id AS kept
FROM sizes JOIN reach USING (doc_id)
GROUP BY doc_id, size
