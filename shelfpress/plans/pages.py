"""Jobs that extract fields from individual pages and responses, before any join to a category."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfpress.functions.text import serialize_field
from shelfpress.operators.captures import current_pages
from shelfpress.operators.details import (
    choose_galleries,
    has_gallery_urls,
    parse_details,
)
from shelfpress.operators.product_pages import parse_product_pages
from shelfpress.schemas import ARTICLE_KEY
from shelfpress.settings import MarkupConfig
from shelfpress.sources.tables import Tables
from shelfpress.workspace import materialize


def current_page_fields(
    spark: SparkSession,
    data_dir: str,
    *fields: str,
    markup: MarkupConfig = MarkupConfig(),
) -> DataFrame:
    """Return the ``url`` and requested product fields of every current page, with lists serialised as strings."""
    pages = parse_product_pages(
        current_pages(Tables(spark, data_dir)["captured_pages"]), fields, markup
    )
    return pages.select("url", *(serialize_field(name).alias(name) for name in fields))


def product_page_fields(
    spark: SparkSession, data_dir: str, markup: MarkupConfig = MarkupConfig()
) -> DataFrame:
    """Extract the title, subtitle, article and photo URLs from every current page."""
    fields = ("title", "subtitle", "article", "photos", "photo_src_missing")
    return current_page_fields(spark, data_dir, *fields, markup=markup)


def product_page_tabs(
    spark: SparkSession, data_dir: str, markup: MarkupConfig = MarkupConfig()
) -> DataFrame:
    """Extract the details and materials lists from every current page."""
    return current_page_fields(
        spark, data_dir, "more_details", "materials", markup=markup
    )


def recover_missing_articles(
    spark: SparkSession, data_dir: str, markup: MarkupConfig = MarkupConfig()
) -> DataFrame:
    """Preview what ``MarkupConfig(recover_articles=True)`` would recover for pages with details but no article line."""
    pages = current_page_fields(spark, data_dir, "article", "recovered", markup=markup)
    return pages.filter(
        F.col("article").isNull() & F.col("recovered").isNotNull()
    ).select("url", "recovered.*")


def product_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each article's current detail response into its product code, two gallery URLs and size text."""
    tables = Tables(spark, data_dir)
    return parse_details(tables["detail_responses"], tables["shops"])


def gallery_fallback(
    spark: SparkSession, data_dir: str, markup: MarkupConfig = MarkupConfig()
) -> DataFrame:
    """Return each article's gallery photos, falling back to its product code's page if its own page has none."""
    details = product_details(spark, data_dir).filter(has_gallery_urls())
    gallery_urls = materialize(
        details.select(*ARTICLE_KEY, "primary_url", "fallback_url")
    )
    galleries = choose_galleries(
        gallery_urls, Tables(spark, data_dir)["captured_pages"], ARTICLE_KEY, markup
    )
    return galleries.select(
        *ARTICLE_KEY, "gallery", serialize_field("photos").alias("photos"), "reason"
    )
