"""Explicit schemas and key columns. Schemas are never inferred from data."""

CATEGORY_KEY = ["site", "category"]
ITEM_KEY = ["site", "category", "item_pos"]
ARTICLE_KEY = ["site", "article"]
DOCUMENT_KEY = ["site", "category", "chunk"]
TRANSLATION_KEY = ["src_lang", "dst_lang", "source_text"]

PRODUCT_FIELDS = {
    "article": "string",
    "title": "string",
    "subtitle": "string",
    "more_details": "array<string>",
    "materials": "array<string>",
    "size_and_fit": "string",
    "colours": "string",
    "photos": "array<string>",
}

# The fields populated by each kind of shop, in CSV column order.
LAYOUTS = {
    "html": [
        "article",
        "title",
        "subtitle",
        "more_details",
        "materials",
        "colours",
        "photos",
    ],
    "json": ["article", "title", "subtitle", "size_and_fit", "colours", "photos"],
}

PRODUCTS_SCHEMA = "site string, category string, item_pos bigint, " + ", ".join(
    f"{name} {data_type}" for name, data_type in PRODUCT_FIELDS.items()
)

REJECTS_SCHEMA = "site string, category string, item_pos bigint, reason string"

DOCUMENTS_SCHEMA = (
    "site string, category string, chunk int, file_name string, heading string, n_records bigint, "
    "first_item_pos bigint, n_images bigint, image_bytes bigint, html string"
)

# Tables with one row per request. A null payload indicates a failed fetch.
CAPTURE_LOG_SCHEMAS = {
    "captured_pages": (
        "page_id bigint, site string, url string, fetched_at timestamp, status int, html string"
    ),
    "search_responses": "response_id bigint, site string, category string, fetched_at timestamp, body string",
    "detail_responses": "detail_id bigint, site string, article string, fetched_at timestamp, body string",
    "translation_pages": (
        "translation_id bigint, src_lang string, dst_lang string, source_text string, "
        "fetched_at timestamp, html string"
    ),
    "captured_images": "image_id bigint, url string, fetched_at timestamp, mime string, content binary",
}

INPUT_TABLE_SCHEMAS = {
    **CAPTURE_LOG_SCHEMAS,
    "shops": "site string, kind string, base_url string",
    "crawl_targets": (
        "target_id bigint, site string, category string, url string, namespaces array<string>, hit_limit int"
    ),
    "product_index": (
        "record_id bigint, site string, sort_rank int, namespaces array<string>, type string, "
        "style_ref string, color struct<code: string, group: string>, title string, subtitle string, "
        "products string, size string"
    ),
    "catalog_files": "file_id bigint, site string, file_name string, written_at timestamp, content string",
    "stored_products": f"row_id bigint, {PRODUCTS_SCHEMA}, collected_at timestamp",
    "pages": "page_id bigint, url string, html string",
}
