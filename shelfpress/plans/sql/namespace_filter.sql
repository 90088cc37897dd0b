SELECT site, category, record_id FROM {{index_matches}}
