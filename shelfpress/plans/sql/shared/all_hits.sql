SELECT response_id, site, category, fetched_at, age, item_pos, hit,
       (hit ->> '$.style_ref') || '_' || (hit ->> '$.color.code') AS article,
       CASE WHEN json_exists(hit, '$.title') THEN hit ->> '$.title' ELSE '--' END AS title,
       CASE WHEN json_exists(hit, '$.subtitle') THEN hit ->> '$.subtitle' ELSE '--' END AS subtitle,
       CASE WHEN json_exists(hit, '$.color.group') THEN hit ->> '$.color.group' ELSE '--' END AS colours
FROM (
    SELECT *, unnest(json_extract(hits, '$[*]')) AS hit, unnest(range(json_array_length(hits)::BIGINT)) AS item_pos
    FROM {{readable_searches}}
)
