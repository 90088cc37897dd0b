WITH per_product AS (
    SELECT products.site, products.category, count(entries.url) AS n_photos, count(n_bytes) AS n_images,
           sum(4 * ((n_bytes + 2) // 3)) AS base64_chars
    FROM stored_products AS products
    LEFT JOIN {{photo_entries}} AS entries USING (row_id)
    LEFT JOIN {{current_images}} AS images USING (url)
    GROUP BY products.site, products.category, row_id
)
SELECT site, category, count(*) AS n_products, sum(n_photos)::BIGINT AS n_photos,
       sum(n_photos - n_images)::BIGINT AS n_missing, count(*) FILTER (n_images = 0) AS n_bare_products,
       coalesce(sum(base64_chars), 0)::BIGINT AS base64_chars
FROM per_product
GROUP BY site, category
