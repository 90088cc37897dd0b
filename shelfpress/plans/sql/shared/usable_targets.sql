SELECT resolved.*, targets.namespaces, coalesce(targets.hit_limit, 1000) AS hit_limit
FROM {{resolve_targets}} AS resolved
JOIN crawl_targets AS targets USING (target_id)
WHERE state = 'usable'
