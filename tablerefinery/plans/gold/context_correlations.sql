WITH factors AS (
    SELECT ano, factor, round(value, 6) AS x, CASE WHEN value IS NOT NULL THEN rate END AS y
    FROM $gold_municipal_features UNPIVOT INCLUDE NULLS (
        value FOR factor IN (population, density, gdp_per_head, farming_share, socio_level, prior_index)
    )
), ranked AS (
    SELECT
        *,
        CASE WHEN x IS NOT NULL THEN (rank() OVER by_x + count(*) OVER by_x) / 2 END AS x_rank,
        CASE WHEN y IS NOT NULL THEN (rank() OVER by_y + count(*) OVER by_y) / 2 END AS y_rank
    FROM factors
    WINDOW by_x AS (PARTITION BY ano, factor ORDER BY x), by_y AS (PARTITION BY ano, factor ORDER BY y)
)
SELECT
    ano, factor, count(x) AS pairs,
    CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS pearson,
    CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x_rank, y_rank) END AS spearman
FROM ranked
GROUP BY ano, factor
