WITH survivors AS (
    SELECT trim(co_municipio, $SPACE) AS code, trim(no_tp_rede, $SPACE) AS network, COLUMNS('^vl_')
    FROM school_index
    WHERE code != '' AND network != ''
    QUALIFY row_number() OVER (PARTITION BY code, network ORDER BY line_no) = 1
)
SELECT code AS co_municipio, network AS no_tp_rede, right(name, 4)::BIGINT AS edition, cell::DOUBLE AS index_value
FROM survivors UNPIVOT (cell FOR name IN (vl_2017, vl_2019, vl_2021, vl_2023, vl_2025))
WHERE regexp_full_match(cell, $NUMBER) AND isfinite(try_cast(cell AS DOUBLE))
