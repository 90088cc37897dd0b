SELECT site, article, count(*) AS n_rows, count(DISTINCT category) AS n_categories,
       count(DISTINCT [title]) AS n_titles, count(DISTINCT photos) AS n_photo_lists,
       min(category) AS first_category, first(item_pos ORDER BY category, item_pos) AS first_item_pos
FROM stored_products
GROUP BY site, article
HAVING count(*) > 1
