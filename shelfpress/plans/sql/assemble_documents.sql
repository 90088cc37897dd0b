FROM {{publish_catalog}}
