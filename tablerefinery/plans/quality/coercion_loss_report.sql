WITH lost AS (
    SELECT column_name, raw_text, trim(raw_text, $SPACE) AS text, count(*) AS uses
    FROM municipal_results UNPIVOT (raw_text FOR column_name IN (COLUMNS('^(ano|co_uf|pc_|meta_)')))
    WHERE NOT regexp_full_match(raw_text, $NUMBER)
    GROUP BY column_name, raw_text
)
SELECT
    column_name,
    CASE
        WHEN text = '' THEN 'blank'
        WHEN text = '-' THEN 'dash'
        WHEN text[1] IN ('<', '>') THEN 'bound'
        WHEN text[-1] = '%' THEN 'percent'
        WHEN regexp_full_match(text, '[+-]?\d+,\d+') THEN 'decimal_comma'
        ELSE 'other'
    END AS cause,
    sum(uses)::BIGINT AS cells,
    count(*) AS distinct_texts,
    first(raw_text ORDER BY uses DESC, raw_text) AS top_text
FROM lost
GROUP BY column_name, cause
