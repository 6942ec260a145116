-- What each partition of the laid-out crawl holds. URLs that name no place share the null one.
WITH parsed AS (
    SELECT
        *,
        regexp_extract(
            url,
            '^https://directory\.example/([^/]+)/([^/]+)/bairros/[1-9][0-9]*/\z',
            ['state', 'slug']
        ) AS place
    FROM directory_pages
)
SELECT
    nullif(place.state, '') AS url_state,
    ('0x' || md5(nullif(place.slug, ''))[:4])::INT % 8 AS slug_bucket,
    count(*) AS n_fetches,
    count(DISTINCT url) AS n_urls,
    coalesce(sum(strlen(html)), 0)::BIGINT AS html_bytes
FROM parsed
GROUP BY ALL
