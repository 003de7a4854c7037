WITH ranked AS (
    SELECT
        ano, co_municipio, no_tp_rede, co_uf, rate,
        count(*) OVER (PARTITION BY ano, co_uf, no_tp_rede) AS peers,
        rank() OVER (PARTITION BY ano, co_uf, no_tp_rede ORDER BY rate DESC) AS state_rank
    FROM $rated_results
    WHERE co_uf IS NOT NULL
)
SELECT r.*, r.rate - p.rate AS rate_change, p.state_rank - r.state_rank AS rank_gain
FROM ranked AS r
LEFT JOIN ranked AS p ON p.co_municipio = r.co_municipio AND p.no_tp_rede = r.no_tp_rede AND p.ano = r.ano - 1
