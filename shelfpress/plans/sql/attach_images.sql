SELECT site, category, item_pos, photo_pos,
       (row_number() OVER (PARTITION BY row_id ORDER BY photo_pos) - 1)::INT AS image_pos, url, data_uri
FROM {{photo_entries}} JOIN {{image_data_uri}} USING (url)
