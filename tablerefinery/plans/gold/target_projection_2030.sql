WITH trends AS (
    SELECT
        co_municipio, no_tp_rede, count(*) AS years_used, max(ano) AS last_year, arg_max(rate, ano) AS last_rate,
        regr_slope(rate, ano) AS slope,
        least(greatest(avg(rate) + slope * (2030 - avg(ano)), 0), 100) AS projected_2030,
        arg_max(final_target, ano) FILTER (final_target IS NOT NULL) AS target_2030,
        CASE WHEN last_year < 2030 THEN (target_2030 - last_rate) / (2030 - last_year) END AS needed_slope
    FROM $rated_results
    GROUP BY co_municipio, no_tp_rede
    HAVING count(*) >= 2
)
SELECT
    co_municipio, no_tp_rede, years_used, last_year,
    CASE WHEN abs(COLUMNS('rate|slope|2030')) <= 1e-9 THEN 0 ELSE COLUMNS('rate|slope|2030') END
FROM trends
