SELECT url, image_id, mime, n_bytes, sha256(content) AS content_sha256 FROM {{current_images}}
