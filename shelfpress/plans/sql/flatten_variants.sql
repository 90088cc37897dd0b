WITH listed AS (
    SELECT *, json_extract(CASE WHEN json_valid(products) THEN products END, '$[*]') AS variants FROM product_index
), unnested AS (
    SELECT record_id, unnest(range(len(variants)))::INT AS variant_pos, site,
           style_ref || '_' || color.code AS article, unnest(variants) AS item
    FROM listed
), flat AS (
    SELECT * EXCLUDE (item), item ->> '$.sku' AS sku, item ->> '$.ean' AS ean, item ->> '$.size' AS variant_size
    FROM unnested
    WHERE json_type(item) = 'OBJECT'
)
SELECT *,
       coalesce(regexp_full_match(ean, '[0-9]{13}')
                AND list_sum([(ascii(ean[i + 1]) - 48) * (1 + i % 2 * 2) FOR i IN range(13)]) % 10 = 0,
                false) AS ean_valid
FROM flat
