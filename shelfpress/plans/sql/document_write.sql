SELECT site, file_name, strlen(html) AS n_bytes, sha256(html) AS html_sha256 FROM {{publish_catalog}}
