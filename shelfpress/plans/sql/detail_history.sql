WITH observations AS (
    SELECT site, article, fetched_at, detail_id,
           product ->> '$.code' AS code, product ->> '$.url' AS url, product ->> '$.sizeAndFit' AS size_text
    FROM (
        SELECT DISTINCT *, json_extract(CASE WHEN json_valid(body) THEN body END, '$.data.product') AS product
        FROM detail_responses
    )
    WHERE json_type(product) = 'OBJECT'
), marked AS (
    SELECT *, [code, url, size_text] IS DISTINCT FROM lag([code, url, size_text]) OVER timeline AS changed
    FROM observations
    WINDOW timeline AS (PARTITION BY site, article ORDER BY fetched_at, detail_id)
), numbered AS (
    SELECT *, (sum(changed::INT) OVER (PARTITION BY site, article ORDER BY fetched_at, detail_id))::INT AS version
    FROM marked
)
SELECT site, article, version, code, url, size_text, min(fetched_at) AS valid_from,
       lead(min(fetched_at)) OVER (PARTITION BY site, article ORDER BY version) AS valid_to,
       count(*) AS n_observations
FROM numbered
GROUP BY site, article, version, code, url, size_text
