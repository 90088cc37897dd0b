WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY site, category) AS n
    FROM (SELECT DISTINCT site, category, article FROM stored_products WHERE regexp_matches(article, '[0-9]'))
)
SELECT site, a.category AS category_a, b.category AS category_b, a.n AS n_a, b.n AS n_b, count(*) AS n_shared,
       count(*) / (a.n + b.n - count(*)) AS jaccard
FROM members AS a JOIN members AS b USING (site, article)
WHERE a.category < b.category
GROUP BY site, a.category, b.category, a.n, b.n
