SELECT site, to_timestamp(floor(epoch(fetched_at) / 3600) * 3600) AS hour_start, count(*) AS n_fetches,
       count(*) FILTER (html IS NULL) AS n_failed,
       count(*) FILTER (status = 429) AS n_throttled,
       count(*) FILTER (status >= 400) AS n_errors,
       coalesce(sum(strlen(html)), 0)::BIGINT AS html_bytes
FROM (SELECT DISTINCT * FROM captured_pages)
GROUP BY ALL
