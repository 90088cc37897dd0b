SELECT site, category, item_pos,
       if(more_details IS NULL, NULL, coalesce(array_to_string(more_details, '<br>'), '')) AS more_details,
       if(materials IS NULL, NULL, coalesce(array_to_string(materials, '<br>'), '')) AS materials
FROM stored_products
