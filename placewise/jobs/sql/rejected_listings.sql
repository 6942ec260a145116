-- The listings that cleaning drops, each with the first reason that applies.
SELECT
    row_idx,
    id,
    bairro,
    CASE
        WHEN id IN (0, 1, 14, 15) THEN 'excluded_id'
        WHEN coalesce(id, id_modalidade, status, id_anunciante) IS NULL
            AND coalesce(cidade, bairro, uf, tipo, descricao, obs, legado, video) IS NULL
            AND coalesce(isnan(preco), true)
            AND coalesce(isnan(area_m2), true)
            AND atualizado_em IS NULL
            THEN 'empty_row'
        ELSE 'no_city'
    END AS reason
FROM listings
WHERE id IN (0, 1, 14, 15) OR coalesce(cidade, '') = ''
