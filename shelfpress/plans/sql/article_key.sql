SELECT site, category, item_pos, article
FROM {{all_hits}}
WHERE response_id IN (SELECT response_id FROM {{current_searches}})
