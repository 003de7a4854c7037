SELECT
    m.co_municipio, trim(m.nome, $SPACE) AS nome,
    m.microrregiao.id AS micro_id, m.microrregiao.nome AS micro_nome,
    m.microrregiao.mesorregiao.id AS meso_id, m.microrregiao.mesorregiao.nome AS meso_nome,
    m.co_uf, s.sigla AS uf_sigla, s.nome AS uf_nome,
    s.regiao.id AS regiao_id, s.regiao.sigla AS regiao_sigla, s.regiao.nome AS regiao_nome
FROM municipalities AS m LEFT JOIN federal_states AS s ON s.id = m.co_uf
