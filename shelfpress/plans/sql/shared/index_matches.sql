SELECT records.*, targets.category, targets.hit_limit
FROM product_index AS records
JOIN {{usable_targets}} AS targets USING (site)
WHERE targets.kind = 'json' AND records.type = 'PRODUCT' AND list_has_any(records.namespaces, targets.namespaces)
