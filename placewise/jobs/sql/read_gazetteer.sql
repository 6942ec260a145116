-- One row per named municipality in each download that is a JSON array.
WITH lists AS (
    SELECT payload_id, CASE WHEN json_valid(body) THEN json_extract(body, '$[*]') END AS elements
    FROM municipality_payloads
),
items AS (
    SELECT payload_id, generate_subscripts(elements, 1) - 1 AS pos, unnest(elements) AS item
    FROM lists
)
SELECT
    payload_id,
    pos,
    CASE
        WHEN json_type(item, '$.id') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(item ->> '$.id' AS BIGINT)
    END AS code,
    item ->> '$.nome' AS nome,
    CASE WHEN json_type(item, '$.UF.sigla') = 'VARCHAR' THEN item ->> '$.UF.sigla' END AS uf
FROM items
WHERE json_type(item, '$.nome') = 'VARCHAR'
