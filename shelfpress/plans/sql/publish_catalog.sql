WITH products AS MATERIALIZED {{filed_products}},
chunked AS (
    SELECT *, (if(count(*) OVER (PARTITION BY site, category) <= 150, ntile(7) OVER listing, ntile(20) OVER listing)
               - 1)::INT AS chunk
    FROM {{cards}}
    WINDOW listing AS (PARTITION BY site, category ORDER BY item_pos)
),
chunks AS (
    SELECT site, category, chunk, upper(site) || '-' || category || '--' || chunk || '.html' AS file_name,
           upper(site) || ' - ' || category AS heading, count(*) AS n_records, min(item_pos) AS first_item_pos,
           sum(n_images)::BIGINT AS n_images, sum(image_bytes)::BIGINT AS image_bytes,
           string_agg(card_html, chr(10) ORDER BY item_pos) AS cards
    FROM chunked GROUP BY site, category, chunk
),
titled AS (
    SELECT *, replace(replace(replace(replace(replace(heading,
                  '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '"', '&#34;'), '''', '&#39;') AS title
    FROM chunks
)
SELECT * EXCLUDE (cards, title),
       concat_ws(
           chr(10), '<!DOCTYPE html>', '<html lang="ru">', '<head>', '<meta charset="utf-8">',
           '<title>' || title || '</title>', '<style>' || {{stylesheet}} || '</style>', '</head>',
           '<body>', '<h1>' || title || '</h1>', cards, '</body>', '</html>', ''
       ) AS html
FROM titled
