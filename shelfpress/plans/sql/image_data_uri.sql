SELECT url, 'data:' || coalesce(mime, 'image/jpeg') || ';base64,' || base64(content) AS data_uri
FROM {{current_images}}
