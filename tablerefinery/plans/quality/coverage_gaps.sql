WITH expected AS (
    SELECT co_municipio, co_uf, unnest([2023, 2024, 2025])::BIGINT AS ano FROM municipalities
), found AS (
    SELECT co_municipio, ano, bool_or(pc_aluno_alfabetizado BETWEEN 0 AND 100) IS TRUE AS covered
    FROM $silver_rows
    GROUP BY co_municipio, ano
)
SELECT
    co_municipio, ano, co_uf, if(covered IS NULL, 'no_row', 'no_rate') AS gap,
    max(ano) FILTER (covered) OVER (PARTITION BY co_municipio ORDER BY ano) AS last_covered_year
FROM expected LEFT JOIN found USING (co_municipio, ano)
QUALIFY covered IS NOT TRUE
