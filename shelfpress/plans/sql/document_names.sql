SELECT DISTINCT site, category, chunk, file_name, upper(site) || ' - ' || category AS heading
FROM {{balanced_chunks}}
