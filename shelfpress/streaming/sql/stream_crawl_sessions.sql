WITH paused AS (
    SELECT *, epoch_us(fetched_at) - epoch_us(lag(fetched_at) OVER (PARTITION BY site ORDER BY fetched_at)) AS pause
    FROM (SELECT DISTINCT * FROM captured_pages)
), numbered AS (
    SELECT *, count(*) FILTER (pause > 30 * 60 * 1e6) OVER (PARTITION BY site ORDER BY fetched_at) AS session
    FROM paused
)
SELECT site, min(fetched_at) AS started_at, max(fetched_at) AS ended_at, count(*) AS n_fetches,
       count(DISTINCT url) AS n_urls, count(*) FILTER (html IS NULL) AS n_failed
FROM numbered
GROUP BY site, session
