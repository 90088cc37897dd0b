WITH products AS (FROM stored_products)
SELECT * EXCLUDE (image_bytes) FROM {{cards}}
