SELECT response_id, item_pos, hits.site, category, hits.article, detail_id,
       (epoch_us(details.fetched_at) - epoch_us(hits.fetched_at)) // 1000 AS wait_ms
FROM {{all_hits}} AS hits
LEFT JOIN detail_responses AS details
       ON details.site = hits.site AND details.article = hits.article AND details.body IS NOT NULL
      AND details.fetched_at BETWEEN hits.fetched_at AND hits.fetched_at + INTERVAL 30 MINUTE
WHERE hits.article IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY response_id, item_pos ORDER BY details.fetched_at, detail_id) = 1
