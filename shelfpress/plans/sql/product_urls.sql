SELECT site, article, primary_url, fallback_url FROM {{product_details}}
