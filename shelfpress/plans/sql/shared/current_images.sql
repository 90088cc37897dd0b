SELECT *, octet_length(content) AS n_bytes FROM captured_images
WHERE content IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, image_id DESC) = 1
