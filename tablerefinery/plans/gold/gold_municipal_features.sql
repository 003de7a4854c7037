WITH rated AS $rated_results, editions AS $school_index_long
SELECT
    r.ano, r.co_municipio, r.no_tp_rede, r.co_uf, r.rate, r.target, p.rate AS prior_rate,
    population, density, gdp_per_head, farming_share, socio_level,
    (
        SELECT arg_max(index_value, edition)
        FROM editions AS e
        WHERE e.co_municipio = r.co_municipio AND e.no_tp_rede = r.no_tp_rede AND e.edition < r.ano
    ) AS prior_index
FROM rated AS r
LEFT JOIN $municipal_stats_wide USING (co_municipio)
LEFT JOIN $socio_silver_build USING (co_municipio, no_tp_rede)
LEFT JOIN rated AS p ON p.co_municipio = r.co_municipio AND p.no_tp_rede = r.no_tp_rede AND p.ano = r.ano - 1
