SELECT * FROM (
    SELECT row_id, site, category, item_pos, unnest(photos) AS url, unnest(range(len(photos)))::INT AS photo_pos
    FROM stored_products
)
WHERE url IS NOT NULL
