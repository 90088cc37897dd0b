WITH stored AS (
    SELECT site, category, item_pos, kind IS DISTINCT FROM 'json' AS has_lists,
           row_number() OVER (PARTITION BY site, category ORDER BY item_pos) - 1 AS record_pos,
           [item FOR item IN coalesce(more_details, []) IF item IS NOT NULL] AS details,
           [item FOR item IN coalesce(materials, []) IF item IS NOT NULL] AS fabrics,
           [url FOR url IN photos IF url IS NOT NULL] AS urls
    FROM stored_products LEFT JOIN shops USING (site)
),
read_back AS (
    SELECT *,
           coalesce(string_split(nullif(array_to_string(details, ',,,'), ''), ',,,'), []) AS read_details,
           coalesce(string_split(nullif(array_to_string(fabrics, ',,,'), ''), ',,,'), []) AS read_fabrics,
           [url FOR url IN string_split(trim(replace(coalesce(array_to_string(urls, ', '), ''), '''', ''), '[]'), ', ')
            IF url <> ''] AS read_urls
    FROM stored
),
lost AS (
    SELECT site, category, item_pos, count(*) AS n_images_lost
    FROM (SELECT *, unnest(urls) AS url FROM read_back) AS entries SEMI JOIN {{current_images}} AS images USING (url)
    WHERE NOT list_contains(read_urls, url)
    GROUP BY ALL
)
SELECT site, category, item_pos, record_pos,
       concat_ws(',', if(has_lists AND details <> read_details, 'more_details', NULL),
                      if(has_lists AND fabrics <> read_fabrics, 'materials', NULL),
                      if(urls <> read_urls, 'photos', NULL)) AS altered,
       coalesce(n_images_lost, 0) AS n_images_lost
FROM read_back LEFT JOIN lost USING (site, category, item_pos)
