SELECT * REPLACE (
    array_to_string(more_details, '<br>') AS more_details, array_to_string(materials, '<br>') AS materials,
    '[' || coalesce(array_to_string(['''' || url || '''' FOR url IN photos], ', '), '') || ']' AS photos
)
FROM {{filed_products}}
