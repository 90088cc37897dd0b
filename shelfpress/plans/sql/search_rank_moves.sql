SELECT site, category, article, min(item_pos) FILTER (age = 2) AS old_pos, min(item_pos) FILTER (age = 1) AS new_pos,
       CASE WHEN old_pos IS NULL THEN 'entered'
            WHEN new_pos IS NULL THEN 'left'
            WHEN new_pos < old_pos THEN 'up'
            WHEN new_pos > old_pos THEN 'down'
            ELSE 'same' END AS movement
FROM {{all_hits}}
SEMI JOIN (SELECT site, category FROM {{readable_searches}} WHERE age = 2) USING (site, category)
WHERE age <= 2 AND article IS NOT NULL
GROUP BY site, category, article
