"""Lineage of collected products: the captures that each one was derived from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfpress.operators import discovery as D
from shelfpress.operators import outcomes as O
from shelfpress.operators.captures import (
    get_latest_details,
    current_pages,
    get_latest_searches,
)
from shelfpress.operators.lookup import salted_join
from shelfpress.plans.discover import SHOP_KINDS, discover
from shelfpress.schemas import ARTICLE_KEY, CATEGORY_KEY, ITEM_KEY
from shelfpress.session import run_concurrently
from shelfpress.settings import MarkupConfig
from shelfpress.sources.tables import Tables
from shelfpress.workspace import materialize, resolve_output_folder, write_table


def _products(tables: Tables, discovery: DataFrame, markup: MarkupConfig) -> DataFrame:
    """Return each product with its source page ``url`` and, for JSON shops, ``detail_id`` and ``detail_at``."""
    pages = tables["captured_pages"]
    responses = tables["detail_responses"]

    def build_link_products() -> DataFrame:
        products = O.select_products(
            O.validate_links(D.explode_links(discovery), pages, markup)
        )
        return materialize(products.select(*ITEM_KEY, "article", "url"))

    def build_hit_products() -> DataFrame:
        hits = materialize(
            D.explode_hits(discovery).select(*ITEM_KEY, "article", "members")
        )
        url = F.when(F.col("gallery") == "primary", F.col("primary_url")).otherwise(
            F.col("fallback_url")
        )
        products = O.select_products(
            O.validate_hits(hits, responses, pages, tables["shops"], markup)
        )
        products = materialize(products.select(*ITEM_KEY, "article", url.alias("url")))
        details = get_latest_details(
            responses, ["detail_id", "fetched_at"]
        ).withColumnRenamed("fetched_at", "detail_at")
        return materialize(
            salted_join(products, details, ARTICLE_KEY, spread_by=ITEM_KEY)
        )

    link_products, hit_products = run_concurrently(
        tables.spark, build_link_products, build_hit_products
    )
    return link_products.unionByName(hit_products, allowMissingColumns=True)


def _get_listing_captures(
    tables: Tables, discovery: DataFrame, pages: DataFrame
) -> DataFrame:
    """Return the ``listing_id`` and ``listed_at`` of each category."""
    html_categories, json_categories = (
        discovery.filter(F.col("kind") == kind).select(*CATEGORY_KEY, "url")
        for kind in SHOP_KINDS
    )
    listings = salted_join(
        html_categories, pages, ["url"], spread_by=CATEGORY_KEY
    ).select(*CATEGORY_KEY, "page_id", "fetched_at")
    searches = get_latest_searches(
        tables["search_responses"], ["response_id", "fetched_at"]
    )
    return listings.union(
        searches.join(json_categories, CATEGORY_KEY, "left_semi")
    ).toDF(*CATEGORY_KEY, "listing_id", "listed_at")


def trace_product_sources(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    markup: MarkupConfig = MarkupConfig(),
) -> DataFrame:
    """Write the ``sources`` table with the listing (or search), detail and page IDs of each collected product.

    ``oldest_at`` is the earliest fetch time of those captures. A product is ``stale`` if that precedes ``listed_at``:
    its listing is newer than its page or detail response, so it should be refetched.
    """
    tables = Tables(spark, data_dir)
    discovery, pages = run_concurrently(
        spark,
        lambda: materialize(discover(tables, SHOP_KINDS, markup)),
        lambda: materialize(
            current_pages(tables["captured_pages"], ["page_id", "fetched_at"])
        ),
    )
    with_pages = materialize(
        salted_join(
            _products(tables, discovery, markup), pages, ["url"], spread_by=ITEM_KEY
        )
    )
    lineage = salted_join(
        with_pages,
        _get_listing_captures(tables, discovery, pages),
        CATEGORY_KEY,
        spread_by=ITEM_KEY,
    )
    oldest_at = F.least("listed_at", "detail_at", "fetched_at")
    sources = lineage.select(
        *(*ITEM_KEY, "article", "listing_id", "detail_id", "page_id", "listed_at"),
        oldest_at.alias("oldest_at"),
        (oldest_at < F.col("listed_at")).alias("stale"),
    )
    return write_table(
        sources,
        resolve_output_folder(spark, output, "trace_product_sources") / "sources",
    )
