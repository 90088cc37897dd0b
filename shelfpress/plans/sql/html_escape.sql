SELECT site, category, item_pos,
       replace(replace(replace(replace(replace(
           coalesce(COLUMNS('^(article|title|subtitle|size_and_fit)$'), ''),
           '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '"', '&#34;'), '''', '&#39;') AS "\1"
FROM stored_products
