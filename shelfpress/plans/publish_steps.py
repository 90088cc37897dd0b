"""Individual publishing steps, from stored products to documents, run on full tables for inspection or reuse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfpress.functions import text
from shelfpress.functions.images import data_uri, mime_type
from shelfpress.functions.names import document_heading, document_name
from shelfpress.operators.captures import get_latest_images
from shelfpress.operators.chunks import assign_chunks
from shelfpress.operators.images import images_for
from shelfpress.operators.lookup import salted_join
from shelfpress.operators.outcomes import encode_list_fields
from shelfpress.operators.render import render_cards
from shelfpress.operators.targets import layout, with_shop_kind
from shelfpress.plans.category_files import load_records
from shelfpress.plans.publish import build_documents, chunk_products, write_documents
from shelfpress.schemas import (
    CATEGORY_KEY,
    DOCUMENT_KEY,
    ITEM_KEY,
    LAYOUTS,
    PRODUCT_FIELDS,
)
from shelfpress.sinks.category_csv import write_category_csv
from shelfpress.sinks.category_table import CategoryTable
from shelfpress.sources.category_csv import (
    select_accepted_categories,
    select_valid_products,
    parse_records,
    with_header,
)
from shelfpress.sources.folders import with_file_digests
from shelfpress.sources.tables import Tables
from shelfpress.workspace import resolve_output_folder

_LIST_FIELDS = ("more_details", "materials")


def _read_layout(tables: Tables, kind: str) -> DataFrame:
    files = with_header(tables["catalog_files"]).filter(
        F.col("header") == F.lit(LAYOUTS[kind])
    )
    return encode_list_fields(
        select_valid_products(parse_records(files.drop("header", "refusal"))),
        LAYOUTS[kind],
    )


def csv_read_html_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read products from category files with the seven-column HTML shop layout."""
    return _read_layout(Tables(spark, data_dir), "html")


def csv_read_json_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read products from category files with the six-column JSON shop layout."""
    return _read_layout(Tables(spark, data_dir), "json")


def csv_write(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the stored products to ``csv``, and return them as publishing would read them back."""
    tables = Tables(spark, data_dir)
    folder = resolve_output_folder(spark, output, "csv_write") / "csv"
    write_category_csv(tables["stored_products"], tables["shops"], folder)
    return encode_list_fields(
        select_valid_products(load_records(tables, csv_folder=folder.path))
    )


def category_overwrite(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the stored products, then overwrite each category that has an accepted category file."""
    tables = Tables(spark, data_dir)
    table = CategoryTable(
        resolve_output_folder(spark, output, "category_overwrite") / "products"
    )
    table.replace(tables["stored_products"].select(*ITEM_KEY, *PRODUCT_FIELDS))
    records = load_records(tables)
    table.replace(select_valid_products(records), select_accepted_categories(records))
    return encode_list_fields(table.read())


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored products per category and categories per site."""
    product_counts = (
        Tables(spark, data_dir)["stored_products"]
        .groupBy(*CATEGORY_KEY)
        .agg(F.count("*").alias("n_products"))
    )
    categories_per_site = product_counts.groupBy("site").agg(
        F.count("*").alias("site_categories")
    )
    return salted_join(
        product_counts, categories_per_site, ["site"], spread_by=["category"]
    )


def list_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize the stored details and materials lists as CSV field values."""
    return encode_list_fields(Tables(spark, data_dir)["stored_products"], _LIST_FIELDS)


def list_to_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the items of the stored details and materials lists with HTML line break tags."""
    joined_cols = (text.join_with_br(F.col(name)).alias(name) for name in _LIST_FIELDS)
    return Tables(spark, data_dir)["stored_products"].select(*ITEM_KEY, *joined_cols)


def photos_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize the stored photo lists as CSV field values."""
    return encode_list_fields(Tables(spark, data_dir)["stored_products"], ["photos"])


def photos_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the photo lists in the category files into one row per URL."""
    products = select_valid_products(
        parse_records(Tables(spark, data_dir)["catalog_files"])
    )
    return products.select(*ITEM_KEY, F.posexplode("photos").alias("photo_pos", "url"))


def html_escape(spark: SparkSession, data_dir: str) -> DataFrame:
    """HTML-escape the article, title, subtitle and size text of the stored products."""
    text_fields = ("article", "title", "subtitle", "size_and_fit")
    escaped_cols = (text.escape_html(F.col(name)).alias(name) for name in text_fields)
    return Tables(spark, data_dir)["stored_products"].select(*ITEM_KEY, *escaped_cols)


def image_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest image for each URL, with a SHA-256 digest in place of its content."""
    images = Tables(spark, data_dir)["captured_images"].withColumn(
        "content_sha256", F.sha2("content", 256)
    )
    return get_latest_images(images, ["image_id", "mime", "n_bytes", "content_sha256"])


def image_data_uri(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the latest image for each URL as a data URI for embedding in documents."""
    uri = data_uri(mime_type(F.col("mime")), F.col("content"))
    return get_latest_images(Tables(spark, data_dir)["captured_images"]).select(
        "url", uri.alias("data_uri")
    )


def chunk_collect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect the ordered list of articles for each document built from the category files.

    Each document comes from a single file, so the collected list is bounded by the size of that file's row.
    """
    chunked = assign_chunks(
        select_valid_products(load_records(Tables(spark, data_dir))).select(
            *ITEM_KEY, "article"
        )
    )
    articles = F.sort_array(F.collect_list(F.struct("chunk_pos", "article")))["article"]
    return chunked.groupBy(*DOCUMENT_KEY, "n_records").agg(
        text.encode_list(articles).alias("articles")
    )


def document_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the file name and heading of each document built from the stored products."""
    chunked = assign_chunks(
        Tables(spark, data_dir)["stored_products"].select(*ITEM_KEY)
    )
    return chunked.filter(F.col("chunk_pos") == 0).select(
        *DOCUMENT_KEY,
        document_name(*DOCUMENT_KEY).alias("file_name"),
        document_heading(*CATEGORY_KEY).alias("heading"),
    )


def _render_layout_cards(tables: Tables, layout_name: str) -> DataFrame:
    products = (
        with_shop_kind(tables["stored_products"], tables["shops"])
        .filter(layout() == layout_name)
        .drop("kind")
    )
    cards = render_cards(
        products, images_for(products, tables["captured_images"]), tables["shops"]
    )
    return cards.select(*ITEM_KEY, "n_images", "card_html")


def render_detail_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render cards with details and materials for the stored products of non-JSON shops."""
    return _render_layout_cards(Tables(spark, data_dir), "html")


def render_size_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render cards with the size text for the stored products of JSON shops."""
    return _render_layout_cards(Tables(spark, data_dir), "json")


def assemble_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build documents from the category files without writing them, as a dry run of publishing."""
    tables = Tables(spark, data_dir)
    return build_documents(
        chunk_products(select_valid_products(load_records(tables))), tables
    )


def document_write(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write documents built from the category files to ``html``, then read back each file's size and digest."""
    tables = Tables(spark, data_dir)
    folder = resolve_output_folder(spark, output, "document_write")
    written_files = write_documents(
        chunk_products(select_valid_products(load_records(tables))), tables, folder
    )
    file_digests = with_file_digests(
        written_files.select("site", "file_name", "path"), folder / "html"
    )
    return file_digests.withColumnRenamed("sha256", "html_sha256").drop("path")
