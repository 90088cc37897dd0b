WITH chunked AS (
    SELECT site, category, item_pos, article,
           (if(count(*) OVER (PARTITION BY site, category) <= 150, ntile(7) OVER listing, ntile(20) OVER listing)
            - 1)::INT AS chunk
    FROM stored_products
    WINDOW listing AS (PARTITION BY site, category ORDER BY item_pos)
)
SELECT *,
       row_number() OVER (PARTITION BY site, category, chunk ORDER BY item_pos) - 1 AS chunk_pos,
       count(*) OVER (PARTITION BY site, category, chunk) AS n_records,
       upper(site) || '-' || category || '--' || chunk || '.html' AS file_name
FROM chunked
