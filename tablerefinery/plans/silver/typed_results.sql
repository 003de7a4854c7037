-- Years and states are small, so reading them through a double is exact.
SELECT
    COLUMNS(lambda name: NOT regexp_matches(name, '^(ano|co_|no_tp_|pc_|meta_)')),
    CASE WHEN regexp_full_match(COLUMNS('^(ano|co_uf)'), $NUMBER)
        THEN COLUMNS('^(ano|co_uf)')::DOUBLE::BIGINT END,
    trim(COLUMNS('^(co_municipio|no_tp_rede)'), $SPACE),
    CASE WHEN regexp_full_match(COLUMNS('^(pc|meta)_'), $NUMBER) THEN COLUMNS('^(pc|meta)_')::DOUBLE END
FROM municipal_results
