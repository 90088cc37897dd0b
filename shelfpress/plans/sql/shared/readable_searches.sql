SELECT *, row_number() OVER (PARTITION BY site, category ORDER BY fetched_at DESC, response_id DESC) AS age
FROM (
    SELECT DISTINCT response_id, site, category, fetched_at,
           json_extract(CASE WHEN json_valid(body) THEN body END, '$.results[0].hits') AS hits
    FROM search_responses
)
WHERE json_type(hits) = 'ARRAY'
