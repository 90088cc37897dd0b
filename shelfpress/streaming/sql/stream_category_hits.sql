SELECT site, category, item_pos, response_id, article, title, subtitle, colours
FROM {{all_hits}}
WHERE age = 1
