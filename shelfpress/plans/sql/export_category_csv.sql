WITH laid_out AS (
    SELECT site, category, item_pos,
           if(kind = 'json', 'article;title;subtitle;size_and_fit;colours;photos',
                             'article;title;subtitle;more_details;materials;colours;photos') AS header,
           if(kind = 'json', [article, title, subtitle, size_and_fit, colours, photos],
                             [article, title, subtitle, more_details, materials, colours, photos]) AS fields
    FROM {{site_filter}} LEFT JOIN shops USING (site)
)
SELECT * EXCLUDE (fields),
       array_to_string(
           [if(regexp_matches(field, '[;"\r\n]'), '"' || replace(field, '"', '""') || '"', coalesce(field, ''))
            FOR field IN fields], ';') AS record
FROM laid_out
