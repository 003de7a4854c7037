SELECT
    header,
    count(*) AS cells,
    string_agg(DISTINCT kind, ',' ORDER BY kind) AS kinds,
    count(DISTINCT if(kind = 'int', 'float', kind)) > 1 AS is_mixed,
    CASE
        WHEN bool_and(kind = 'int') THEN 'bigint'
        WHEN bool_and(kind IN ('int', 'float')) THEN 'double'
        WHEN bool_and(kind = 'bool') THEN 'boolean'
        WHEN bool_and(kind = 'datetime') THEN 'timestamp'
        ELSE 'string'
    END AS stored_type
FROM $extra_cells
GROUP BY header
