SELECT
    ano, co_uf, no_tp_rede, count(*) AS results, count(target) AS with_target,
    count(*) FILTER (rate >= target) AS met,
    met / nullif(with_target, 0) AS met_share,
    avg(round(target - rate, 6)) FILTER (rate < target) AS mean_shortfall,
    first(co_municipio ORDER BY round(target - rate, 6) DESC, co_municipio) FILTER (rate < target)
        AS worst_municipio
FROM $rated_results
GROUP BY ano, co_uf, no_tp_rede
