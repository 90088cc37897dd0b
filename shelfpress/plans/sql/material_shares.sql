WITH entries AS (
    SELECT site, category, item_pos, unnest(range(len(materials)))::INT AS entry_pos,
           regexp_extract_all(unnest(materials), '[0-9]+(?:[.,][0-9]+)? *% *\p{L}+') AS mentions
    FROM stored_products
), mentioned AS (
    SELECT * EXCLUDE (mentions), unnest(range(len(mentions)))::INT AS mention_pos, unnest(mentions) AS mention
    FROM entries
)
SELECT * EXCLUDE (mention), lower(trim(split_part(mention, '%', 2), ' ')) AS material,
       replace(split_part(mention, '%', 1), ',', '.')::DOUBLE AS "percent"
FROM mentioned
