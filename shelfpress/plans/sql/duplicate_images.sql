SELECT url, min(url) OVER copies AS canonical_url, sha256(content) AS content_sha256, n_bytes,
       count(*) OVER copies AS n_urls
FROM {{current_images}}
WHERE n_bytes > 0
WINDOW copies AS (PARTITION BY content)
QUALIFY n_urls > 1
