SELECT site, category, item_pos, title, subtitle, colours
FROM {{all_hits}}
WHERE response_id IN (SELECT response_id FROM {{current_searches}})
