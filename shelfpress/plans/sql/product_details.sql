WITH parsed AS (
    SELECT site, article, json_valid(body) AS valid,
           json_extract(CASE WHEN json_valid(body) THEN body END, '$.data.product') AS product
    FROM detail_responses
    WHERE body IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY site, article ORDER BY fetched_at DESC, detail_id DESC) = 1
)
SELECT site, article,
       CASE WHEN NOT valid THEN 'bad_json' WHEN json_type(product) = 'OBJECT' THEN 'ok' ELSE 'no_product' END AS state,
       product ->> '$.code' AS code,
       base_url || (product ->> '$.url') AS primary_url,
       base_url || '/' || (product ->> '$.code') AS fallback_url,
       CASE WHEN json_type(product, '$.sizeAndFit') = 'VARCHAR'
            THEN replace(replace(replace(product ->> '$.sizeAndFit',
                 '<br />', ''), 'Подробную информацию см. в размерной сетке.', ''), chr(10), ' ')
            WHEN state = 'ok' THEN '--' END AS size_and_fit
FROM parsed LEFT JOIN shops USING (site)
