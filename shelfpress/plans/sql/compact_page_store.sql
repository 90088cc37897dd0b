SELECT url, page_id, fetched_at, status, sha256(html) AS html_sha256, n_captures, n_failed, n_versions
FROM (
    SELECT url, count(DISTINCT page_id) AS n_captures, count(DISTINCT page_id) FILTER (html IS NULL) AS n_failed,
           count(DISTINCT html) AS n_versions
    FROM captured_pages
    GROUP BY url
)
LEFT JOIN {{current_pages}} USING (url)
