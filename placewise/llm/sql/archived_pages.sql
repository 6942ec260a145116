WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload,
           max(page_id) OVER (PARTITION BY coalesce(html, '')) AS original_id
    FROM pages),
typed AS (SELECT *, strlen(payload) >= 1000 AND page_id < original_id AS is_revisit FROM payloads)
SELECT
    page_id,
    strlen(payload) AS payload_bytes,
    sha1(payload) AS payload_digest,
    CASE WHEN is_revisit THEN 'revisit' ELSE 'response' END AS record_type,
    CASE WHEN is_revisit THEN original_id END AS refers_to
FROM typed
