-- Each embedding's nearest other one, found by comparing it with every one.
-- Squaring a square root can land just below an exact half, which the tiny addend makes good.
WITH usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE len(embedding) = 64 AND len(list_filter(embedding, lambda x: isfinite(x))) = 64
),
nearest AS (
    SELECT
        own.vec_id,
        min({
            'distance': round(list_distance(own.vector, other.vector) ^ 2 + 1e-14, 9),
            'match_id': other.vec_id
        }) AS best
    FROM usable AS own JOIN usable AS other ON own.vec_id <> other.vec_id
    GROUP BY own.vec_id
)
SELECT vec_id, best.match_id AS match_id, best.distance AS distance
FROM embeddings LEFT JOIN nearest USING (vec_id)
