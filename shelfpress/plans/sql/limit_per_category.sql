SELECT site, category, item_pos, record_id FROM {{search_index}}
