WITH matched AS (
    SELECT site, category, item_pos,
           regexp_extract(size_and_fit,
                          replace('(N) *[xх×] *(N)(?: *[xх×] *(N))? *(cm|см|mm|мм)', 'N', '[0-9]+(?:[.,][0-9]+)?'),
                          ['a', 'b', 'c', 'unit']) AS parts,
           if(parts['unit'] IN ('mm', 'мм'), 10, 1) AS per_cm
    FROM stored_products
    WHERE size_and_fit IS NOT NULL
)
SELECT site, category, item_pos,
       try_cast(replace(parts.a, ',', '.') AS DOUBLE) / per_cm AS first_cm,
       try_cast(replace(parts.b, ',', '.') AS DOUBLE) / per_cm AS second_cm,
       try_cast(replace(parts.c, ',', '.') AS DOUBLE) / per_cm AS third_cm
FROM matched
