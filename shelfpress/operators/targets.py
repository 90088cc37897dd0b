"""Resolve the target categories to collect and filter rows by shop."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfpress.functions.names import category_from_url
from shelfpress.operators.lookup import salted_join
from shelfpress.schemas import CATEGORY_KEY
from shelfpress.settings import ALL_SITES


def filter_by_site(df: DataFrame, site: str = ALL_SITES) -> DataFrame:
    """Filter to one site, or keep all rows for ``ALL_SITES``. An unknown site matches no rows."""
    return df if site == ALL_SITES else df.filter(F.col("site") == site)


def with_shop_kind(df: DataFrame, shops: DataFrame) -> DataFrame:
    """Add the ``kind`` of each row's shop, or null if the site is not a known shop."""
    return df.join(shops.select("site", "kind"), "site", "left")


def layout() -> Column:
    """Return the file and card layout for a row's ``kind``. Unknown shops default to the HTML layout."""
    return F.when(F.col("kind") == "json", "json").otherwise("html")


def filter_by_shop_kind(df: DataFrame, shops: DataFrame, kind: str) -> DataFrame:
    """Filter to rows whose shop is of the given kind."""
    return df.join(shops.filter(F.col("kind") == kind), "site", "left_semi")


def _named(targets: DataFrame, shops: DataFrame) -> DataFrame:
    url_category = F.when(F.col("kind") == "html", category_from_url(F.col("url")))
    return with_shop_kind(targets, shops).withColumn(
        "category", F.coalesce("category", url_category)
    )


def resolve_targets(targets: DataFrame, shops: DataFrame) -> DataFrame:
    """Return every target with its ``kind``, resolved ``category`` and validation ``state``."""
    named_targets = _named(targets, shops)
    first_ids = named_targets.groupBy(*CATEGORY_KEY).agg(
        F.min("target_id").alias("first_id")
    )
    state = (
        F.when(F.col("kind").isNull(), "unknown_site")
        .when(F.coalesce("category", F.lit("")) == "", "no_category")
        .when(F.col("target_id") > F.col("first_id"), "duplicate")
        .otherwise("usable")
    )
    resolved = salted_join(
        named_targets, first_ids, CATEGORY_KEY, spread_by=["target_id"]
    )
    return resolved.select(
        "target_id", "site", "kind", "category", "url", state.alias("state")
    )


def get_usable_targets(targets: DataFrame, shops: DataFrame) -> DataFrame:
    """Deduplicate targets with a known site and non-empty category, keeping the lowest ``target_id`` per category key."""
    valid_targets = _named(targets, shops).filter(
        F.col("kind").isNotNull() & (F.col("category") != "")
    )
    first_target = F.min_by(
        F.struct("target_id", "kind", "url", "namespaces", "hit_limit"), "target_id"
    )
    return (
        valid_targets.groupBy(*CATEGORY_KEY)
        .agg(first_target.alias("first"))
        .select(*CATEGORY_KEY, "first.*")
    )
