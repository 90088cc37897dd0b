SELECT site, category, item_pos,
       if(more_details IS NULL, NULL, coalesce(array_to_string(more_details, ',,,'), '')) AS more_details,
       if(materials IS NULL, NULL, coalesce(array_to_string(materials, ',,,'), '')) AS materials
FROM stored_products
