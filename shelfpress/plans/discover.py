"""Standalone jobs for discovery, the first collection stage: resolve the categories and list their items."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfpress.operators import discovery as D
from shelfpress.operators import targets as T
from shelfpress.operators.lookup import salted_join, prefilter_captures
from shelfpress.schemas import CATEGORY_KEY, ITEM_KEY
from shelfpress.settings import MarkupConfig
from shelfpress.sources.tables import Tables
from shelfpress.workspace import materialize, resolve_output_folder, write_table

SHOP_KINDS = ("html", "json")


def read_targets(tables: Tables) -> DataFrame:
    """Read the usable crawl targets."""
    return T.get_usable_targets(tables["crawl_targets"], tables["shops"])


def discover(
    tables: Tables,
    kinds: Sequence[str] = SHOP_KINDS,
    markup: MarkupConfig = MarkupConfig(),
) -> DataFrame:
    """Run discovery (see ``operators.discovery``) on the usable targets of the given shop kinds."""
    targets = read_targets(tables)
    discovery_dfs = []
    if "html" in kinds:
        pages = prefilter_captures(
            tables["captured_pages"], tables["crawl_targets"], ["url"]
        )
        discovery_dfs.append(D.discover_listings(targets, pages, markup))
    if "json" in kinds:
        discovery_dfs.append(D.discover_searches(targets, tables["search_responses"]))
    return reduce(DataFrame.unionByName, discovery_dfs)


def resolve_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the categories to collect, deriving each HTML category's name from its listing URL."""
    tables = Tables(spark, data_dir)
    return T.resolve_targets(tables["crawl_targets"], tables["shops"])


def listing_links(
    spark: SparkSession, data_dir: str, markup: MarkupConfig = MarkupConfig()
) -> DataFrame:
    """Return every product link on the first listing page of each HTML category, in page order."""
    return D.explode_links(discover(Tables(spark, data_dir), ["html"], markup))


def search_hits(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return every hit in each JSON category's current search response.

    Targets whose response is missing or unreadable are written to ``unreadable_targets``.
    """
    discovery = materialize(discover(Tables(spark, data_dir), ["json"]))
    folder = resolve_output_folder(spark, output, "search_hits")
    write_table(D.unreadable_targets(discovery), folder / "unreadable_targets")
    return D.explode_hits(discovery).select(
        *ITEM_KEY, "article", "title", "subtitle", "colours"
    )


def discovered_counts(
    spark: SparkSession, data_dir: str, markup: MarkupConfig = MarkupConfig()
) -> DataFrame:
    """Count the discovered items per category, with site and overall totals, to size the upcoming run."""
    counts = materialize(
        D.count_discovered(discover(Tables(spark, data_dir), SHOP_KINDS, markup))
    )
    site_totals = counts.groupBy("site").agg(F.sum("n_discovered").alias("site_total"))
    run_total = counts.agg(F.sum("n_discovered")).scalar()
    return salted_join(
        counts, site_totals, ["site"], spread_by=CATEGORY_KEY
    ).withColumn("run_total", run_total)
