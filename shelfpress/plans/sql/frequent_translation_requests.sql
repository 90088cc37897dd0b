SELECT src_lang, dst_lang, source_text, count(DISTINCT translation_id) AS n_requests
FROM translation_pages
GROUP BY ALL
HAVING n_requests >= 0.0045 * (SELECT count(DISTINCT translation_id) FROM translation_pages)
