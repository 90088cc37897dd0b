SELECT site, category, item_pos,
       concat('[', array_to_string(list_transform(photos, lambda url: '''' || url || ''''), ', '), ']') AS photos
FROM stored_products
