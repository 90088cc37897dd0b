SELECT DISTINCT image_id, url, coalesce(octet_length(content), 0) AS n_bytes,
       CASE WHEN content IS NULL THEN 'failed'
            WHEN image_id NOT IN (SELECT image_id FROM {{current_images}}) THEN 'superseded'
            WHEN url NOT IN (SELECT url FROM {{photo_entries}}) THEN 'unreferenced'
            ELSE 'keep' END AS verdict
FROM captured_images
