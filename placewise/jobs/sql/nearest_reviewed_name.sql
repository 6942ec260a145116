-- Each name vector's nearest one among those with a reviewed text, found by comparing every pair.
-- Squaring a square root can land just below an exact half, which the tiny addend makes good.
WITH latest AS (
    SELECT row_idx, city_name
    FROM match_reviews
    QUALIFY row_number() OVER (PARTITION BY row_idx ORDER BY reviewed_at DESC, review_id DESC) = 1
),
meanings AS (
    SELECT cidade AS raw_name, city_name
    FROM listings JOIN latest USING (row_idx)
    WHERE city_name IS NOT NULL
    GROUP BY cidade, city_name
    QUALIFY row_number() OVER (PARTITION BY cidade ORDER BY count(*) DESC, city_name) = 1
),
names AS (
    SELECT vector_id, raw_name, embedding::DOUBLE[] AS vector
    FROM name_vectors
    WHERE len(embedding) = 384 AND len(list_filter(embedding, lambda x: isfinite(x))) = 384
),
reviewed AS (
    FROM names JOIN meanings USING (raw_name)
),
nearest AS (
    SELECT
        names.vector_id,
        min({
            'distance': round(list_distance(names.vector, reviewed.vector) ^ 2 + 1e-14, 9),
            'reviewed_id': reviewed.vector_id,
            'city_name': city_name
        }) AS best
    FROM names, reviewed
    GROUP BY names.vector_id
)
SELECT
    vector_id,
    best.reviewed_id AS reviewed_id,
    best.city_name AS city_name,
    best.distance AS distance
FROM name_vectors LEFT JOIN nearest USING (vector_id)
