"""Individual collection steps, run over the full tables for debugging and tracing data lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfpress.functions import json_values as J
from shelfpress.functions import names
from shelfpress.operators import outcomes as O
from shelfpress.operators.captures import current_pages, get_latest_searches
from shelfpress.operators.details import enrich_hits, parse_galleries
from shelfpress.operators.discovery import explode_hits, explode_links
from shelfpress.operators.extract import attributes, extract_fields
from shelfpress.operators.hits import hit_values, unpack_hits
from shelfpress.operators.search import (
    HIT_FIELDS,
    limit_matches,
    filter_indexed_products,
    match_targets,
)
from shelfpress.operators.translations import (
    TRANSLATED_FIELDS,
    parse_translation_responses,
)
from shelfpress.plans.collect import collect
from shelfpress.plans.discover import discover, read_targets
from shelfpress.plans.pages import current_page_fields, product_details
from shelfpress.schemas import ARTICLE_KEY, CATEGORY_KEY, ITEM_KEY, LAYOUTS
from shelfpress.settings import ALL_SITES, MarkupConfig
from shelfpress.sources.tables import Tables
from shelfpress.workspace import stage


def seed_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per category to collect."""
    return read_targets(Tables(spark, data_dir)).select(
        "site", "kind", "category", "url"
    )


def site_filter(spark: SparkSession, data_dir: str, site: str = ALL_SITES) -> DataFrame:
    """Return the stored products for ``site``: all sites by default, no rows for an unknown site."""
    return O.encode_list_fields(Tables(spark, data_dir, site)["stored_products"])


def page_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the HTML of the current capture for each URL."""
    return current_pages(Tables(spark, data_dir)["captured_pages"], ["page_id", "html"])


def category_from_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the category, if any, from each target's URL."""
    category = names.category_from_url(F.col("url")).alias("category")
    return Tables(spark, data_dir)["crawl_targets"].select("target_id", "url", category)


def extract_links(
    spark: SparkSession, data_dir: str, markup: MarkupConfig = MarkupConfig()
) -> DataFrame:
    """Extract the product links from every current page, whether or not it is a target's listing."""
    pages = current_pages(
        Tables(spark, data_dir)["captured_pages"], showing=[markup.product_link]
    )
    links = extract_fields(pages, hrefs=attributes(markup.product_link, "href"))
    return links.select("url", F.posexplode("hrefs").alias("link_pos", "href"))


def extract_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main heading from every current page."""
    return current_page_fields(spark, data_dir, "title")


def extract_subtitle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the short description from every current page."""
    return current_page_fields(spark, data_dir, "subtitle")


def extract_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the details list from every current page."""
    return current_page_fields(spark, data_dir, "more_details")


def extract_materials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the materials list from every current page."""
    return current_page_fields(spark, data_dir, "materials")


def extract_article(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the article line from every current page."""
    return current_page_fields(spark, data_dir, "article")


def article_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the article from every current page, falling back to the details list when it is missing."""
    return current_page_fields(
        spark, data_dir, "article", markup=MarkupConfig(recover_articles=True)
    )


def extract_photos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the product photos from every current page."""
    return current_page_fields(spark, data_dir, "photos", "photo_src_missing")


def extract_gallery(
    spark: SparkSession, data_dir: str, markup: MarkupConfig = MarkupConfig()
) -> DataFrame:
    """Return one row per gallery photo on each current page."""
    pages = current_pages(
        Tables(spark, data_dir)["captured_pages"], showing=[markup.gallery_photo]
    )
    return parse_galleries(pages, markup).select(
        "url", F.posexplode("sources").alias("photo_pos", "src")
    )


def extract_translation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the response to each translation request."""
    captures = Tables(spark, data_dir).on_all_cores("translation_pages")
    return parse_translation_responses(
        captures.select("translation_id", "source_text", "html")
    ).distinct()


def _follow_listed_links(tables: Tables) -> DataFrame:
    return O.follow_links(
        explode_links(stage(discover(tables, ["html"]))), tables["captured_pages"]
    )


def follow_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each listed link to its article or a reject reason."""
    return _follow_listed_links(Tables(spark, data_dir)).select(
        *ITEM_KEY, "article", "reason"
    )


def product_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the HTML shops' product rows before translation."""
    return O.encode_list_fields(
        O.select_products(_follow_listed_links(Tables(spark, data_dir))),
        LAYOUTS["html"],
    )


def translate_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the HTML shops' product text fields after translation."""
    return O.encode_list_fields(
        collect(Tables(spark, data_dir), ["html"]).products, TRANSLATED_FIELDS
    )


def search_hits_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw hits in every current search response, including categories that are no longer targets."""
    responses = get_latest_searches(Tables(spark, data_dir)["search_responses"])
    hits = responses.select(
        *CATEGORY_KEY, F.posexplode(hit_values(F.col("body"))).alias("item_pos", "hit")
    )
    return hits.withColumns(
        {"item_pos": F.col("item_pos").cast("long"), "hit": J.as_text(F.col("hit"))}
    )


def _get_latest_hits(tables: Tables) -> DataFrame:
    return unpack_hits(
        get_latest_searches(tables["search_responses"]),
        hit_values(F.col("body")),
        CATEGORY_KEY,
    )


def article_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the article lookup key for each current hit."""
    return _get_latest_hits(Tables(spark, data_dir)).select(*ITEM_KEY, "article")


def json_field_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each current hit's text fields. Missing keys default to ``--``; JSON nulls stay null."""
    return _get_latest_hits(Tables(spark, data_dir)).select(
        *ITEM_KEY, "title", "subtitle", "colours"
    )


def enrich_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each listed hit with its article's detail response, whose fields take precedence."""
    tables = Tables(spark, data_dir)
    hits = explode_hits(stage(discover(tables, ["json"])))
    return enrich_hits(hits, tables["detail_responses"], tables["shops"])


def product_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the primary and fallback URLs used to look up each article's gallery."""
    return product_details(spark, data_dir).select(
        *ARTICLE_KEY, "primary_url", "fallback_url"
    )


def clean_size_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each article's size description, cleaned for printing."""
    return product_details(spark, data_dir).select(*ARTICLE_KEY, "size_and_fit")


def require_photos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the JSON shops' hits that remain after dropping those without a photo."""
    return O.encode_list_fields(
        collect(Tables(spark, data_dir), ["json"]).products, ["article", "photos"]
    )


def reject_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every item rejected during collection, with the reason."""
    return O.select_rejects(collect(Tables(spark, data_dir)).outcomes)


def union_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of the HTML and JSON shops' products without writing any output."""
    return O.encode_list_fields(collect(Tables(spark, data_dir)).products)


def namespace_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the index records that match each JSON category's search filter."""
    tables = Tables(spark, data_dir)
    return match_targets(tables["product_index"], read_targets(tables)).select(
        *CATEGORY_KEY, "record_id"
    )


def limit_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matching index records within each category's hit limit, with their positions."""
    tables = Tables(spark, data_dir)
    targets = read_targets(tables)
    return limit_matches(
        match_targets(tables["product_index"], targets, only_hits=True), targets
    )


def hit_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each indexed product to the fields that a search returns."""
    hits = filter_indexed_products(Tables(spark, data_dir)["product_index"]).select(
        "record_id", *HIT_FIELDS
    )
    return hits.withColumns(
        {"color_code": F.col("color.code"), "color_group": F.col("color.group")}
    ).drop("color")
