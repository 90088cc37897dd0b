"""Streaming jobs that maintain tables from page captures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfpress.functions.clock import utc_hour
from shelfpress.functions.text import serialize_field
from shelfpress.operators.captures import get_latest_captures
from shelfpress.operators.discovery import extract_distinct_links
from shelfpress.operators.product_pages import parse_product_pages
from shelfpress.settings import MarkupConfig, TriggerConfig
from shelfpress.sources.tables import Tables
from shelfpress.streaming.runner import deduplicate_stream, maintain_table
from shelfpress.workspace import resolve_output_folder


def stream_product_pages(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    trigger: TriggerConfig = TriggerConfig(),
    markup: MarkupConfig = MarkupConfig(),
) -> DataFrame:
    """Upsert each URL's latest page into ``products``, deleting the row if the page no longer has an article.

    Pages without an article stay in the state as tombstones, so an older capture cannot restore a deleted product.
    """
    capture_columns = ["site", "page_id", "fetched_at"]
    fields = ["article", "title", "subtitle", "more_details", "materials", "photos"]
    captures = Tables(spark, data_dir).stream(
        "captured_pages", trigger.files_per_batch, on_all_cores=True
    )
    pages = parse_product_pages(
        captures.filter(F.isnotnull("html")).drop("status"),
        fields,
        markup,
        only_articles=True,
    )
    latest_pages = get_latest_captures(
        pages, ["url"], "page_id", [*capture_columns, *fields]
    )
    folder = resolve_output_folder(spark, output, "stream_product_pages")
    products = maintain_table(
        latest_pages, folder, trigger, "products", ["url"], deleted=F.isnull("article")
    )
    return products.select(
        "url", *capture_columns, *(serialize_field(name).alias(name) for name in fields)
    )


def stream_new_links(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    trigger: TriggerConfig = TriggerConfig(),
    markup: MarkupConfig = MarkupConfig(),
) -> DataFrame:
    """Maintain ``links``: every distinct product link per site, with its first-seen and last-seen timestamps."""
    captures = Tables(spark, data_dir).stream(
        "captured_pages", trigger.files_per_batch, on_all_cores=True
    )
    pages = extract_distinct_links(captures.drop("status"), markup)
    first_capture = F.min(F.struct("fetched_at", "page_id", "url"))
    links = (
        pages.withColumn("href", F.explode("links"))
        .groupBy("site", "href")
        .agg(
            first_capture["page_id"].alias("first_page_id"),
            first_capture["fetched_at"].alias("first_seen"),
            first_capture["url"].alias("listing_url"),
            F.max("fetched_at").alias("last_seen"),
        )
    )
    return maintain_table(
        links,
        resolve_output_folder(spark, output, "stream_new_links"),
        trigger,
        "links",
        ["site", "href"],
    )


def stream_fetch_health(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    trigger: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain ``health``: fetch, failure, throttling, error and byte counts per site and UTC hour."""
    fetches = (
        Tables(spark, data_dir)
        .stream("captured_pages", trigger.files_per_batch)
        .select(
            "page_id",
            "site",
            "status",
            utc_hour("fetched_at").alias("hour_start"),
            F.octet_length("html").alias("n_bytes"),
        )
    )
    group_keys = ["site", "hour_start"]
    hourly_metrics = (
        deduplicate_stream(fetches, "page_id")
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("n_fetches"),
            F.count_if(F.isnull("n_bytes")).alias("n_failed"),
            F.count_if(F.col("status") == 429).alias("n_throttled"),
            F.count_if(F.col("status") >= 400).alias("n_errors"),
            F.coalesce(F.sum("n_bytes"), F.lit(0)).alias("html_bytes"),
        )
    )
    return maintain_table(
        hourly_metrics,
        resolve_output_folder(spark, output, "stream_fetch_health"),
        trigger,
        "health",
        group_keys,
    )
