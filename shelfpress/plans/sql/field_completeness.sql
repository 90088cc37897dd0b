WITH texts AS (
    SELECT site, category, unnest(['title', 'subtitle', 'size_and_fit', 'colours']) AS field,
           unnest([title, subtitle, size_and_fit, colours]) AS value
    FROM stored_products
), lists AS (
    SELECT site, category, unnest(['more_details', 'materials', 'photos']) AS field,
           unnest([more_details, materials, photos]) AS value
    FROM stored_products
), classed AS (
    SELECT site, category, field, value IN ('--', '-') AS placeholder, regexp_matches(value, '[^ \t\r\n]') AS has_text
    FROM texts
    UNION ALL
    SELECT site, category, field, len(value) = 1 AND value[1] IS NOT DISTINCT FROM '--' OR nullif(value IS NULL, true),
           regexp_matches(coalesce(array_to_string(value, ''), ''), '[^ \t\r\n]')
    FROM lists
)
SELECT site, category, field,
       count(*) FILTER (placeholder IS NULL) AS n_null,
       count(*) FILTER (placeholder) AS n_placeholder,
       count(*) FILTER (NOT placeholder AND NOT has_text) AS n_blank,
       count(*) FILTER (NOT placeholder AND has_text) AS n_filled
FROM classed
GROUP BY ALL
