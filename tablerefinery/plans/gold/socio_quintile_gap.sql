WITH levelled AS (
    SELECT ano, rate, round(socio_level, 6) AS level
    FROM $rated_results JOIN $socio_silver_build USING (co_municipio, no_tp_rede)
    WHERE socio_level IS NOT NULL
), placed AS (
    SELECT *, 1 + 5 * (rank() OVER (same_year ORDER BY level) - 1) // count(*) OVER same_year AS fifth
    FROM levelled
    WINDOW same_year AS (PARTITION BY ano)
)
SELECT
    ano, fifth::INTEGER AS quintile, count(*) AS results, min(level) AS min_level, max(level) AS max_level,
    avg(rate) AS mean_rate,
    first_value(avg(rate)) OVER (PARTITION BY ano ORDER BY fifth DESC) - avg(rate) AS gap_to_top
FROM placed
GROUP BY ano, fifth
