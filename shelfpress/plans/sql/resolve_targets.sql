WITH named AS (
    SELECT target_id, site, kind,
           coalesce(category, CASE WHEN kind = 'html' THEN string_split(url, 'en/')[2] END) AS category, url
    FROM crawl_targets LEFT JOIN shops USING (site)
)
SELECT *,
       CASE WHEN kind IS NULL THEN 'unknown_site'
            WHEN coalesce(category, '') = '' THEN 'no_category'
            WHEN target_id > min(target_id) OVER (PARTITION BY site, category) THEN 'duplicate'
            ELSE 'usable' END AS state
FROM named
