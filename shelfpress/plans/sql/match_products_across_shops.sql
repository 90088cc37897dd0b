WITH worded AS (
    SELECT row_id, site,
           list_distinct(regexp_extract_all(lower(concat_ws(' ', title, subtitle)), '[\p{L}\p{Nd}]+')) AS words
    FROM stored_products
), uses AS (
    SELECT row_id, site, len(words) AS n, unnest(words) AS word FROM worded WHERE len(words) >= 5
)
SELECT a.row_id AS row_id_a, b.row_id AS row_id_b, a.site AS site_a, b.site AS site_b,
       count(*) / (a.n + b.n - count(*)) AS jaccard
FROM uses AS a JOIN uses AS b USING (word)
WHERE a.row_id < b.row_id AND a.site <> b.site
GROUP BY a.row_id, b.row_id, a.site, b.site, a.n, b.n
HAVING 5 * count(*) >= 4 * (a.n + b.n - count(*))
