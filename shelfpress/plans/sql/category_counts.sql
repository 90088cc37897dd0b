SELECT site, category, count(*) AS n_products, count(*) OVER (PARTITION BY site) AS site_categories
FROM stored_products
GROUP BY site, category
