SELECT site, article, size_and_fit FROM {{product_details}}
