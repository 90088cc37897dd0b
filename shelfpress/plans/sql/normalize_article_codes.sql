WITH matched AS (
    SELECT site, category, item_pos, article,
           regexp_extract(article, '(((?:[A-Z0-9]{3,}-){2}[A-Z0-9]{3,})/([A-Z0-9]{3,}))(?: ([A-Z0-9]+))?',
                          ['code', 'model', 'variant', 'suffix']) AS parts
    FROM stored_products JOIN shops USING (site)
    WHERE kind = 'html'
)
SELECT * EXCLUDE (parts), nullif(parts.code, '') AS code, nullif(parts.model, '') AS model,
       nullif(parts.variant, '') AS variant, nullif(parts.suffix, '') AS suffix,
       CASE WHEN parts.code <> '' THEN 'coded'
            WHEN contains(article, 'Ref.') OR contains(article, 'Réf.') THEN 'labelled'
            ELSE 'suspect' END AS state
FROM matched
