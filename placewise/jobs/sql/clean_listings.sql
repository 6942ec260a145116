-- The listings that cleaning keeps, with codes decoded and missing values null.
SELECT
    row_idx,
    id,
    CASE id_modalidade
        WHEN 1 THEN 'Venda'
        WHEN 2 THEN 'Aluguel'
        WHEN 3 THEN 'Temporada'
        ELSE id_modalidade::VARCHAR
    END AS id_modalidade,
    CASE status WHEN 1 THEN 'Ativo' WHEN 2 THEN 'Inativo' ELSE status::VARCHAR END AS status,
    cidade,
    nullif(bairro, '') AS bairro,
    nullif(uf, '') AS uf,
    id_anunciante,
    nullif(tipo, '') AS tipo,
    CASE WHEN NOT isnan(preco) THEN preco END AS preco,
    CASE WHEN NOT isnan(area_m2) THEN area_m2 END AS area_m2,
    nullif(descricao, '') AS descricao,
    nullif(obs, '') AS obs
FROM listings
WHERE (id IS NULL OR id NOT IN (0, 1, 14, 15)) AND cidade <> ''
