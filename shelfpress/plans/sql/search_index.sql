SELECT site, category, row_number() OVER (PARTITION BY site, category ORDER BY sort_rank, record_id) - 1 AS item_pos,
       record_id, style_ref, color.code AS color_code, color."group" AS color_group, title, subtitle, products, size
FROM {{index_matches}}
QUALIFY item_pos < hit_limit
