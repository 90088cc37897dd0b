SELECT site, kind, category, url FROM {{usable_targets}}
