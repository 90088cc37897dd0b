-- The card of each row of `products`, which the including statement defines.
WITH pictures AS (
    SELECT site, category, item_pos, count(*) AS n_images, sum(n_bytes) AS image_bytes,
           string_agg(
               '<img src="data:' || replace(replace(replace(replace(replace(coalesce(mime, 'image/jpeg'),
                   '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '"', '&#34;'), '''', '&#39;')
               || ';base64,' || base64(content) || '" alt="">', '' ORDER BY photo_pos
           ) AS images
    FROM (SELECT *, unnest(photos) AS url, generate_subscripts(photos, 1) AS photo_pos FROM products)
    JOIN {{current_images}} USING (url)
    GROUP BY site, category, item_pos
),
escaped AS (
    SELECT site, category, item_pos, kind IS NOT DISTINCT FROM 'json' AS is_json,
           [coalesce(array_to_string([
                replace(replace(replace(replace(replace(item,
                    '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '"', '&#34;'), '''', '&#39;')
                FOR item IN items IF item IS NOT NULL], '<br>'), '')
            FOR items IN [[title], [subtitle], [article], more_details, materials, [size_and_fit]]] AS texts
    FROM products LEFT JOIN shops USING (site)
)
SELECT site, category, item_pos, texts[1] AS title_html, texts[2] AS subtitle_html, texts[3] AS article_html,
       if(is_json, NULL, texts[4]) AS details_html, if(is_json, NULL, texts[5]) AS materials_html,
       if(is_json, texts[6], NULL) AS size_html, coalesce(n_images, 0)::INT AS n_images,
       concat_ws(
           chr(10), '<article class="card">', concat('<div class="photos">', images, '</div>'), '<div>',
           '<h2>' || title_html || '</h2>', '<p>' || subtitle_html || '</p>', '<p>Артикул: ' || article_html || '</p>',
           '<p>Размеры и посадка:<br>' || size_html || '</p>', '<p>Больше деталей:<br>' || details_html || '</p>',
           '<p>Материалы:<br>' || materials_html || '</p>', '</div>', '</article>'
       ) AS card_html,
       coalesce(image_bytes, 0) AS image_bytes
FROM escaped LEFT JOIN pictures USING (site, category, item_pos)
