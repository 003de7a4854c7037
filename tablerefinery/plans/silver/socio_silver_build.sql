WITH survivors AS (
    SELECT
        trim(co_municipio, $SPACE) AS code,
        trim(no_tp_rede, $SPACE) AS network,
        CASE WHEN regexp_full_match(qt_alunos, $NUMBER) THEN qt_alunos::DOUBLE END AS heads,
        CASE WHEN regexp_full_match(media_nivel, $NUMBER) THEN media_nivel::DOUBLE END AS level,
        isfinite(heads) AND isfinite(level) AND heads > 0 AS usable
    FROM socio_levels
    WHERE code != '' AND network != ''
    QUALIFY row_number() OVER (PARTITION BY code, network, trim(localizacao, $SPACE) ORDER BY line_no) = 1
)
SELECT
    code AS co_municipio,
    network AS no_tp_rede,
    count(*) FILTER (usable) AS locations,
    coalesce(sum(heads) FILTER (usable), 0) AS pupils,
    sum(heads * level) FILTER (usable) / sum(heads) FILTER (usable) AS socio_level
FROM survivors
GROUP BY code, network
