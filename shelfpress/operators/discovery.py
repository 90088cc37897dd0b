"""Discover the items in each category from its listing page links or its search hits.

A *discovery* DataFrame has one row per target: ``site``, ``category``, ``kind``, ``url``, a ``captured``
flag, and the ordered ``items`` (null if they cannot be parsed). The items come from a single page or
response, so row size is bounded by the size of that payload.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfpress.functions.urls import resolve_url
from shelfpress.operators.captures import current_pages, get_latest_searches
from shelfpress.operators.extract import attributes, extract_fields
from shelfpress.operators.hits import hit_values, unpack_hits
from shelfpress.operators.lookup import salted_join
from shelfpress.schemas import CATEGORY_KEY
from shelfpress.settings import MarkupConfig

_TARGET_COLUMNS = [*CATEGORY_KEY, "kind", "url"]


def links_to_follow(hrefs_col: str, markup: MarkupConfig) -> Column:
    """Return the array of links, resolved against the page's ``url`` if ``markup.resolve_links`` is set."""
    if not markup.resolve_links:
        return F.col(hrefs_col)
    return F.transform(hrefs_col, lambda href: resolve_url(F.col("url"), href)).alias(
        hrefs_col
    )


def discover_listings(
    targets: DataFrame, pages: DataFrame, markup: MarkupConfig = MarkupConfig()
) -> DataFrame:
    """Build discovery rows for HTML targets from the product links on the current page at each target URL."""
    listings = salted_join(
        targets.filter(F.col("kind") == "html").select(*_TARGET_COLUMNS),
        current_pages(pages, showing=[markup.product_link]),
        on=["url"],
        spread_by=CATEGORY_KEY,
        load=lambda matched_pages: extract_fields(
            matched_pages, items=attributes(markup.product_link, "href")
        ),
    )
    return listings.select(
        *_TARGET_COLUMNS,
        F.col("items").isNotNull().alias("captured"),
        links_to_follow("items", markup),
    )


def discover_searches(targets: DataFrame, responses: DataFrame) -> DataFrame:
    """Build discovery rows for JSON targets from the hits in each target's latest search response."""
    searches = targets.filter(F.col("kind") == "json").join(
        get_latest_searches(responses), CATEGORY_KEY, "left"
    )
    body = F.col("body")
    return searches.select(
        *_TARGET_COLUMNS,
        body.isNotNull().alias("captured"),
        hit_values(body).alias("items"),
    )


def explode_links(discovery: DataFrame) -> DataFrame:
    """Explode HTML targets into one row per link, with ``item_pos`` and ``href``."""
    links = discovery.filter(F.col("kind") == "html").select(
        *CATEGORY_KEY, F.posexplode("items")
    )
    return links.select(
        *CATEGORY_KEY,
        F.col("pos").cast("long").alias("item_pos"),
        F.col("col").alias("href"),
    )


def extract_distinct_links(
    pages: DataFrame, markup: MarkupConfig = MarkupConfig()
) -> DataFrame:
    """Replace ``html`` with ``links``, the page's deduplicated, non-empty product links."""
    page_links = extract_fields(pages, links=attributes(markup.product_link, "href"))
    return page_links.withColumn(
        "links", F.array_distinct(F.filter("links", lambda href: href != ""))
    )


def explode_hits(discovery: DataFrame) -> DataFrame:
    """Explode JSON targets into one row per hit, with the columns of ``unpack_hits``."""
    return unpack_hits(
        discovery.filter(F.col("kind") == "json"),
        F.coalesce("items", F.array()),
        CATEGORY_KEY,
    )


def readable_categories(discovery: DataFrame) -> DataFrame:
    """Return the categories a run may overwrite. Unreadable ones are excluded so their data is not wiped."""
    return discovery.filter(F.col("items").isNotNull()).select(*CATEGORY_KEY, "kind")


def unreadable_targets(discovery: DataFrame) -> DataFrame:
    """Return targets with null ``items``, with ``problem`` marking the capture as ``missing`` or ``unreadable``."""
    problem = F.when(F.col("captured"), "unreadable").otherwise("missing")
    return discovery.filter(F.col("items").isNull()).select(
        *_TARGET_COLUMNS, problem.alias("problem")
    )


def count_discovered(discovery: DataFrame) -> DataFrame:
    """Replace ``items`` with its size, ``n_discovered``, which is 0 when ``items`` is null."""
    n_items = F.coalesce(F.array_size("items"), F.lit(0)).cast("long")
    return discovery.select(
        *CATEGORY_KEY, "kind", "captured", n_items.alias("n_discovered")
    )
