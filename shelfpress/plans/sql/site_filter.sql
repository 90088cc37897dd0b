SELECT site, category, item_pos, article, title, subtitle,
       lists.more_details, lists.materials, size_and_fit, colours, encoded.photos
FROM stored_products
JOIN {{list_encode}} AS lists USING (site, category, item_pos)
JOIN {{photos_encode}} AS encoded USING (site, category, item_pos)
