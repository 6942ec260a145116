-- Each name vector's nearest cached city vector, found by comparing it with every one.
-- Squaring a square root can land just below an exact half, which the tiny addend makes good.
WITH cities AS (
    SELECT entry_id, city_key, embedding::DOUBLE[] AS vector
    FROM city_vectors
    WHERE len(embedding) = 384 AND len(list_filter(embedding, lambda x: isfinite(x))) = 384
),
names AS (
    SELECT vector_id, embedding::DOUBLE[] AS vector
    FROM name_vectors
    WHERE len(embedding) = 384 AND len(list_filter(embedding, lambda x: isfinite(x))) = 384
),
nearest AS (
    SELECT
        vector_id,
        min({
            'distance': round(list_distance(names.vector, cities.vector) ^ 2 + 1e-14, 9),
            'entry_id': entry_id,
            'city_key': city_key
        }) AS best
    FROM names, cities
    GROUP BY vector_id
)
SELECT vector_id, best.entry_id AS entry_id, best.city_key AS city_key, best.distance AS distance
FROM name_vectors LEFT JOIN nearest USING (vector_id)
