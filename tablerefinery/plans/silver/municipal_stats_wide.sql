WITH lines AS (
    SELECT
        trim(d1c, $SPACE) AS code, d2c,
        CASE WHEN regexp_full_match(v, $NUMBER) AND isfinite(try_cast(v AS DOUBLE)) THEN v::DOUBLE END AS figure
    FROM municipal_stats
    WHERE code != '' AND (
        d3c = '2021' AND d2c IN ('37', '516', '520', '528', '6574') OR d3c = '2022' AND d2c IN ('93', '6318', '614')
    )
    QUALIFY row_number() OVER (PARTITION BY code, d2c ORDER BY line_no) = 1
)
SELECT
    code AS co_municipio,
    max(figure) FILTER (d2c = '37') AS gdp,
    max(figure) FILTER (d2c = '516') AS farming_share,
    max(figure) FILTER (d2c = '520') AS industry_share,
    max(figure) FILTER (d2c = '528') AS government_share,
    max(figure) FILTER (d2c = '6574') AS services_share,
    max(figure) FILTER (d2c = '93') AS population,
    max(figure) FILTER (d2c = '6318') AS area,
    max(figure) FILTER (d2c = '614') AS density,
    CASE WHEN population > 0 THEN 1000 * gdp / population END AS gdp_per_head
FROM lines
GROUP BY code
