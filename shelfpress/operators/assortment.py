"""Compute when each product was on offer from the capture history of its category's listing page or search.

A *snapshot* is one parseable capture: its ``listing``, ``fetched_at``, ``capture_id`` and distinct ``items``. A listing
is keyed by URL, or by site and category. Targets with the same URL share snapshots, which are compared only once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfpress.functions import json_values as J
from shelfpress.operators.discovery import extract_distinct_links
from shelfpress.operators.hits import hit_values, unpack_hits
from shelfpress.operators.ordering import number_rows, with_offset_columns
from shelfpress.schemas import CATEGORY_KEY
from shelfpress.settings import MarkupConfig
from shelfpress.workspace import materialize


def _listing_key(*key_columns: str) -> Column:
    return F.to_json(F.array(*key_columns)).alias("listing")


def target_listing_key() -> Column:
    """Return the ``listing`` key that joins a valid target to its snapshots."""
    return (
        F.when(F.col("kind") == "html", _listing_key("url"))
        .otherwise(_listing_key(*CATEGORY_KEY))
        .alias("listing")
    )


def page_snapshots(
    pages: DataFrame, markup: MarkupConfig = MarkupConfig()
) -> DataFrame:
    """Build snapshots from pages with product links. Pages without any are skipped, as they may be error pages."""
    pages_with_links = extract_distinct_links(
        pages.select("url", "fetched_at", "page_id", "html"), markup
    ).filter(F.size("links") > 0)
    capture_id = F.col("page_id").alias("capture_id")
    items = F.col("links").alias("items")
    return pages_with_links.select(
        _listing_key("url"), "fetched_at", capture_id, items
    ).distinct()


def search_snapshots(responses: DataFrame) -> DataFrame:
    """Build snapshots from responses with a hits array. An empty array counts, as it means nothing is on offer."""
    valid_responses = responses.withColumn(
        "hits", J.evaluate_once(hit_values(F.col("body")))
    ).filter(F.isnotnull("hits"))
    padded_hits = F.array_append("hits", F.lit(None).cast("string"))
    hits = unpack_hits(
        valid_responses, padded_hits, [*CATEGORY_KEY, "fetched_at", "response_id"]
    )
    by_capture = hits.groupBy(
        _listing_key(*CATEGORY_KEY),
        "fetched_at",
        F.col("response_id").alias("capture_id"),
    )
    return by_capture.agg(F.collect_set("article").alias("items"))


def compute_offer_periods(snapshots: DataFrame) -> DataFrame:
    """Return one row per ``listing``, ``item`` and run of consecutive snapshots that contain the item.

    Each snapshot is compared with the previous and next ones, and only items that start or end a run are exploded. An
    item present in a million consecutive snapshots therefore produces just two intermediate rows. An item's start and
    end events alternate, so they can be paired by rank.
    """
    numbered = number_rows(
        materialize(snapshots), ["listing"], ["fetched_at", "capture_id"]
    )
    with_neighbours = with_offset_columns(
        numbered, ["listing"], "rank", -1, before="items"
    )
    with_neighbours = with_offset_columns(
        with_neighbours, ["listing"], "rank", 1, after="items", next_at="fetched_at"
    )
    starting_items, ending_items = (
        F.array_except("items", F.coalesce(neighbour, F.array()))
        for neighbour in ("before", "after")
    )
    boundary_items = F.posexplode(F.array(starting_items, ending_items)).alias(
        "closes", "items"
    )
    boundaries = with_neighbours.select(
        "listing",
        F.col("rank").alias("snapshot"),
        "fetched_at",
        "next_at",
        boundary_items,
    )
    events = materialize(
        boundaries.withColumn("item", F.explode("items")).drop("items")
    )

    ranked_events = number_rows(events, ["listing", "item"], ["snapshot", "closes"])
    return ranked_events.groupBy(
        "listing", "item", (F.floor(F.col("rank") / 2) + 1).cast("int").alias("period")
    ).agg(
        F.min("fetched_at").alias("listed_from"),
        F.max("fetched_at").alias("last_seen"),
        F.max_by("next_at", "closes").alias("delisted_at"),
        (F.max("snapshot") - F.min("snapshot") + 1).alias("n_snapshots"),
    )
