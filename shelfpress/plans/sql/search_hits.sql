SELECT site, category, item_pos, article, title, subtitle, colours
FROM {{all_hits}}
SEMI JOIN (SELECT * FROM {{usable_targets}} WHERE kind = 'json') USING (site, category)
WHERE response_id IN (SELECT response_id FROM {{current_searches}})
