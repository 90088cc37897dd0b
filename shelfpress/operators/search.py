"""Run each category's search request against a dump of the shop's search index."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfpress.functions import json_values as J
from shelfpress.functions.text import article_key
from shelfpress.operators.hits import product_members
from shelfpress.operators.lookup import salted_join
from shelfpress.operators.ordering import number_rows
from shelfpress.schemas import CATEGORY_KEY, ITEM_KEY

# Search request parameters: record type, hit limit (unless the target overrides it) and returned fields.
PRODUCT_TYPE = "PRODUCT"
DEFAULT_HIT_LIMIT = 1000
HIT_FIELDS = ["style_ref", "color", "title", "subtitle", "products", "size"]
_SERVICE_SORT_COLUMNS = ["sort_rank", "record_id"]


def filter_indexed_products(index: DataFrame) -> DataFrame:
    """Filter the index to products, dropping looks and other record types that searches never return."""
    return index.filter(F.col("type") == PRODUCT_TYPE)


def _within_default_limit(targets: DataFrame) -> bool:
    return targets.filter(F.col("hit_limit") > DEFAULT_HIT_LIMIT).isEmpty()


def _top_rows_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the top ``DEFAULT_HIT_LIMIT`` rows per key, with their 1-based row number in ``place``."""
    ranked = df.withColumn(
        "place",
        F.row_number().over(Window.partitionBy(*keys).orderBy(*_SERVICE_SORT_COLUMNS)),
    )
    return ranked.filter(F.col("place") <= DEFAULT_HIT_LIMIT)


def match_targets(
    index: DataFrame, targets: DataFrame, only_hits: bool = False
) -> DataFrame:
    """Return one row per pair of JSON target and indexed product that share a namespace.

    Both namespace arrays are exploded and joined on site and namespace, so a record is paired only with matching
    targets, however many its shop has. With ``only_hits``, records ranked too low in their namespace to be a hit
    for any target are pruned first, which limits the join fan-out when many targets share a namespace.
    """
    namespace = F.explode(F.array_distinct("namespaces")).alias("namespace")
    hit_limit = F.coalesce("hit_limit", F.lit(DEFAULT_HIT_LIMIT)).alias("hit_limit")
    target_namespaces = targets.filter(F.col("kind") == "json").select(
        *CATEGORY_KEY, hit_limit, namespace
    )
    product_namespaces = filter_indexed_products(index).select(
        "site",
        "record_id",
        "sort_rank",
        F.col("color.group").alias("colour_group"),
        namespace,
    )
    if only_hits and _within_default_limit(targets):
        product_namespaces = _top_rows_per_key(
            product_namespaces, ["site", "namespace"]
        ).drop("place")
    matches = salted_join(
        product_namespaces,
        target_namespaces,
        ["site", "namespace"],
        spread_by=["record_id"],
        how="inner",
    )
    return matches.drop("namespace").distinct()


def limit_matches(matches: DataFrame, targets: DataFrame) -> DataFrame:
    """Return each target's matches up to its hit limit, numbered by ``item_pos`` in the search service's sort order.

    Up to the default limit, Spark applies a per-task top-k before the shuffle. It does not do so for higher
    limits, so if any target has one, all matches are ranked in blocks instead.
    """
    projected = matches.drop("colour_group")
    if _within_default_limit(targets):
        ranked = _top_rows_per_key(projected, CATEGORY_KEY).withColumn(
            "rank", F.col("place").cast("long") - 1
        )
    else:
        ranked = number_rows(projected, CATEGORY_KEY, _SERVICE_SORT_COLUMNS)
    top_matches = ranked.filter(F.col("rank") < F.col("hit_limit"))
    return top_matches.select(
        *CATEGORY_KEY, F.col("rank").alias("item_pos"), "record_id"
    )


def search(index: DataFrame, targets: DataFrame) -> DataFrame:
    """Return the hits for every target. Only IDs are ranked; the wide columns are joined back to the top matches."""
    top_matches = limit_matches(match_targets(index, targets, only_hits=True), targets)
    return top_matches.join(index.select("record_id", *HIT_FIELDS), "record_id")


def to_hits(search_results: DataFrame) -> DataFrame:
    """Convert ``search`` results to hits as the service would return them, keeping null fields as JSON nulls."""
    hit_json = F.to_json(
        F.struct("style_ref", "color", "title", "subtitle"),
        {"ignoreNullFields": "false"},
    )
    return search_results.select(
        *ITEM_KEY,
        article_key(F.col("style_ref"), F.col("color.code")).alias("article"),
        product_members(J.parse(hit_json)).alias("members"),
    )
