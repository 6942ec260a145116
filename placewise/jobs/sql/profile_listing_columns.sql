-- The missing, empty and filled cells of each listing column, outside test records.
WITH texts AS (
    SELECT COLUMNS(*)::VARCHAR
    FROM (
        SELECT * EXCLUDE (row_idx, delivered_at) REPLACE (
            CASE WHEN NOT isnan(preco) THEN preco END AS preco,
            CASE WHEN NOT isnan(area_m2) THEN area_m2 END AS area_m2
        )
        FROM listings
        WHERE id IS NULL OR id NOT IN (0, 1, 14, 15)
    )
)
SELECT
    column_name,
    count(*) FILTER (cell IS NULL) AS n_missing,
    count(*) FILTER (cell = '') AS n_empty,
    count(*) FILTER (cell <> '') AS n_values,
    count(cell) = 0
        AND column_name NOT IN ('id', 'id_modalidade', 'status', 'cidade', 'bairro') AS dropped
FROM texts UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
GROUP BY column_name
