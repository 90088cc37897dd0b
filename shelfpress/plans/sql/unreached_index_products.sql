SELECT record_id, site, style_ref, coalesce(n, 0) AS n_targets,
       CASE WHEN coalesce(list_count(namespaces), 0) = 0 THEN 'no_namespace'
            WHEN n IS NULL THEN 'no_target'
            ELSE 'over_limit' END AS cause
FROM product_index
LEFT JOIN (SELECT record_id, count(*) AS n FROM {{index_matches}} GROUP BY ALL) USING (record_id)
WHERE type = 'PRODUCT' AND record_id NOT IN (SELECT record_id FROM {{search_index}})
