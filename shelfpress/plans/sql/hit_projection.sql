SELECT record_id, style_ref, title, subtitle, products, size, color.code AS color_code, color."group" AS color_group
FROM product_index
WHERE type = 'PRODUCT'
