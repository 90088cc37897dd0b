SELECT target_id, url, string_split(url, 'en/')[2] AS category FROM crawl_targets
