SELECT site, category, color."group" AS colour_group, count(*) AS n_products
FROM {{index_matches}}
WHERE color."group" IS NOT NULL
GROUP BY ALL
