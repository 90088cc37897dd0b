SELECT url, page_id, html FROM {{current_pages}}
