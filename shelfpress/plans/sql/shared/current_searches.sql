SELECT * FROM search_responses
WHERE body IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY site, category ORDER BY fetched_at DESC, response_id DESC) = 1
