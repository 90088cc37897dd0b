"""Crawler monitoring reports: rejected items, missing captures, and markup and schema drift."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfpress.functions import json_values as J
from shelfpress.functions.clock import utc_day
from shelfpress.operators.details import parse_details
from shelfpress.operators.discovery import explode_hits, explode_links
from shelfpress.operators.extract import extract_fields, has_match
from shelfpress.operators.hits import hit_values
from shelfpress.operators.images import explode_photos
from shelfpress.operators.outcomes import collect_hits, follow_links
from shelfpress.plans.discover import discover
from shelfpress.schemas import CATEGORY_KEY
from shelfpress.session import get_shuffle_partitions
from shelfpress.settings import MarkupConfig
from shelfpress.sources.tables import Tables
from shelfpress.workspace import (
    materialize,
    resolve_output_folder,
    prepare_overwrite_path,
    stage,
)

# Maps each payload type to its source table and column.
PAYLOAD_SOURCES = {
    "page": ("captured_pages", "html"),
    "search": ("search_responses", "body"),
    "detail": ("detail_responses", "body"),
    "translation": ("translation_pages", "html"),
    "image": ("captured_images", "content"),
}


def reject_summary(
    spark: SparkSession, data_dir: str, markup: MarkupConfig = MarkupConfig()
) -> DataFrame:
    """Count the items of each category by outcome: collected, or the reason they were rejected."""
    tables = Tables(spark, data_dir)
    discovery = stage(discover(tables, markup=markup))
    pages = tables["captured_pages"]
    outcomes = follow_links(explode_links(discovery), pages, markup).unionByName(
        collect_hits(
            explode_hits(discovery),
            tables["detail_responses"],
            pages,
            tables["shops"],
            markup,
        )
    )
    counts = outcomes.groupBy(
        *CATEGORY_KEY, F.coalesce("reason", F.lit("collected")).alias("outcome")
    ).agg(F.count("*").alias("n_items"), F.min("item_pos").alias("first_item_pos"))
    return counts.withColumn(
        "share",
        F.col("n_items") / F.sum("n_items").over(Window.partitionBy(*CATEGORY_KEY)),
    )


def _select_requests(df: DataFrame, request_type: str, resource_col: str) -> DataFrame:
    with_resource = df.filter(F.isnotnull(resource_col))
    return with_resource.select(
        F.lit(request_type).alias("need"), "site", F.col(resource_col).alias("resource")
    )


def _count_requests(*requests: DataFrame) -> DataFrame:
    return (
        reduce(DataFrame.union, requests)
        .groupBy("need", "site", "resource")
        .agg(F.count("*").alias("n_waiting"))
    )


def _filter_uncaptured(
    requests: DataFrame, captures: DataFrame, payload_col: str
) -> DataFrame:
    captured_urls = (
        captures.filter(F.isnotnull(payload_col))
        .select(F.col("url").alias("resource"))
        .distinct()
    )
    return requests.join(captured_urls, "resource", "left_anti")


def fetch_backlog(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    markup: MarkupConfig = MarkupConfig(),
) -> DataFrame:
    """Write the ``requests`` table: the resources still to be fetched and the number of items waiting on each.

    Both sides are deduplicated by key before joining, so a heavily referenced URL is one row and causes no skew.
    """
    tables = Tables(spark, data_dir)
    discovery = stage(discover(tables, markup=markup))
    details = parse_details(tables["detail_responses"], tables["shops"]).filter(
        F.col("state") == "ok"
    )
    details = materialize(
        details.select("site", F.col("article").alias("resource"), "primary_url")
    )

    uncaptured_targets = discovery.filter(~F.col("captured"))
    target_requests = _count_requests(
        _select_requests(
            uncaptured_targets.filter(F.col("kind") == "html"), "listing", "url"
        ),
        _select_requests(
            uncaptured_targets.filter(F.col("kind") == "json"), "search", "category"
        ),
    )
    page_requests = _count_requests(
        _select_requests(
            explode_links(discovery).filter(F.col("href") != ""), "product_page", "href"
        ),
        _select_requests(details, "gallery", "primary_url"),
    )
    detail_requests = _count_requests(
        _select_requests(explode_hits(discovery), "detail", "article")
    )
    image_requests = _count_requests(
        _select_requests(explode_photos(tables["stored_products"]), "image", "url")
    )
    backlog = materialize(
        target_requests.unionByName(
            _filter_uncaptured(page_requests, tables["captured_pages"], "html")
        )
        .unionByName(detail_requests.join(details, ["site", "resource"], "left_anti"))
        .unionByName(
            _filter_uncaptured(image_requests, tables["captured_images"], "content")
        )
    )
    # Range partitioning keeps a small shop in one file and splits a large one across several.
    repartitioned = backlog.repartitionByRange(
        get_shuffle_partitions(spark), "need", "site", "resource"
    )
    writer = (
        repartitioned.write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy("need", "site")
    )
    writer.parquet(
        prepare_overwrite_path(
            resolve_output_folder(spark, output, "fetch_backlog") / "requests"
        )
    )
    return backlog


def selector_drift(
    spark: SparkSession, data_dir: str, markup: MarkupConfig = MarkupConfig()
) -> DataFrame:
    """Count the pages that still match the extraction selectors, per shop and day.

    A ``title_rate`` far below the ``previous_title_rate`` is an early sign of a site redesign.
    """
    successful_captures = (
        Tables(spark, data_dir)
        .on_all_cores("captured_pages")
        .filter("status = 200 AND html IS NOT NULL")
    )
    pages = extract_fields(
        successful_captures.select(
            "page_id", "site", utc_day("fetched_at").alias("day"), "html"
        ),
        listing=has_match(markup.product_link),
        gallery=has_match(markup.gallery_photo),
        product=has_match(markup.tabs),
        title=has_match(markup.title),
    )
    n_product_pages = F.count_if("product")
    daily_stats = (
        pages.distinct()
        .groupBy("site", "day")
        .agg(
            F.count("*").alias("n_pages"),
            F.count_if("listing").alias("n_listings"),
            F.count_if("gallery").alias("n_galleries"),
            n_product_pages.alias("n_product_pages"),
            F.try_divide(
                F.count_if(F.col("product") & F.col("title")), n_product_pages
            ).alias("title_rate"),
        )
    )
    prior_days_window = (
        Window.partitionBy("site")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return daily_stats.withColumn(
        "previous_title_rate",
        F.last("title_rate", ignorenulls=True).over(prior_days_window),
    )


def _typed_keys(members: Column, prefix: str) -> Column:
    def describe_field(entry: Column) -> Column:
        field = F.concat(F.lit(prefix), entry["key"])
        return F.struct(
            field.alias("field"), J.type_name(entry["value"]).alias("json_type")
        )

    return F.coalesce(
        F.transform(J.deduplicate_entries(members), describe_field), F.array()
    )


def hit_schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the keys and value types in each shop's search hits, with first-seen and last-seen timestamps."""
    responses = Tables(spark, data_dir)["search_responses"].dropDuplicates(
        ["response_id"]
    )
    hits = (
        responses.select(
            "site", "fetched_at", F.explode(hit_values(F.col("body"))).alias("hit")
        )
        .withColumn("members", J.evaluate_once(J.members(F.col("hit"))))
        .withColumn(
            "colour", J.evaluate_once(J.members(J.member(F.col("members"), "color")))
        )
    )
    fields = F.array_union(
        _typed_keys(F.col("members"), ""), _typed_keys(F.col("colour"), "color.")
    )
    return (
        hits.select("site", "fetched_at", F.inline(fields))
        .groupBy("site", "field", "json_type")
        .agg(
            F.count("*").alias("n_hits"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
        )
    )


def approx_crawl_reach(
    spark: SparkSession, data_dir: str, precision: int = 14
) -> DataFrame:
    """Estimate the distinct pages captured per shop and day, and over a trailing seven-day window.

    The captures are scanned once into daily HyperLogLog sketches, which are unioned for the weekly estimate.
    Each sketch has ``2 ** precision`` registers; at the default the standard error is about 0.8%.
    """
    pages = Tables(spark, data_dir)["captured_pages"].filter(F.isnotnull("html"))
    daily_sketches = pages.groupBy("site", utc_day("fetched_at").alias("day")).agg(
        F.hll_sketch_agg(F.xxhash64("url"), precision).alias("sketch")
    )
    with_offsets = daily_sketches.withColumn(
        "days_later", F.explode(F.sequence(F.lit(0), F.lit(6)))
    )
    estimates = with_offsets.groupBy(
        "site", F.date_add("day", "days_later").alias("day")
    ).agg(
        F.max(F.when(F.col("days_later") == 0, F.hll_sketch_estimate("sketch"))).alias(
            "urls_day"
        ),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("urls_week"),
    )
    return estimates.filter(F.isnotnull("urls_day"))


def approx_payload_quantiles(
    spark: SparkSession, data_dir: str, accuracy: int = 2000
) -> DataFrame:
    """Estimate daily size quantiles for each payload type. The relative rank error is at most ``1 / accuracy``."""
    tables = Tables(spark, data_dir)
    size_dfs = (
        tables[table]
        .filter(F.isnotnull(column))
        .select(
            F.lit(payload_type),
            utc_day("fetched_at"),
            F.octet_length(column).cast("long"),
        )
        for payload_type, (table, column) in PAYLOAD_SOURCES.items()
    )
    quantiles = {"p50_bytes": 0.5, "p90_bytes": 0.9, "p99_bytes": 0.99}
    estimates = F.percentile_approx("n_bytes", list(quantiles.values()), accuracy)
    return (
        reduce(DataFrame.union, size_dfs)
        .toDF("payload", "day", "n_bytes")
        .groupBy("payload", "day")
        .agg(
            F.count("*").alias("n_payloads"),
            F.max("n_bytes").alias("max_bytes"),
            *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
        )
    )
