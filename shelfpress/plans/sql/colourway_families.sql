SELECT site, style_ref, count(*) AS n_records, count(DISTINCT color.code) AS n_colourways,
       coalesce(string_agg(DISTINCT colour_group, ',' ORDER BY colour_group), '') AS colour_groups,
       first(record_id ORDER BY sort_rank, record_id) AS lead_record_id,
       first(title ORDER BY sort_rank, record_id) AS lead_title
FROM (SELECT *, nullif(lower(trim(color."group", ' ')), '') AS colour_group FROM product_index)
WHERE type = 'PRODUCT' AND style_ref IS NOT NULL
GROUP BY site, style_ref
