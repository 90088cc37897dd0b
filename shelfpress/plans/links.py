"""Jobs that analyse the link graph of captured pages."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfpress.functions.urls import resolve_url
from shelfpress.operators.captures import current_pages
from shelfpress.operators.discovery import links_to_follow
from shelfpress.operators.extract import attributes, extract_fields
from shelfpress.operators.graph import follow_chains, find_nearest_roots, page_rank
from shelfpress.operators.lookup import salted_join
from shelfpress.operators.ordering import number_rows
from shelfpress.operators.outcomes import follow_links
from shelfpress.plans.discover import discover, read_targets
from shelfpress.schemas import CATEGORY_KEY, ITEM_KEY
from shelfpress.settings import MarkupConfig, Selector
from shelfpress.sources.tables import Tables
from shelfpress.workspace import stage


def _read_listing_targets(tables: Tables) -> DataFrame:
    return (
        read_targets(tables)
        .filter(F.col("kind") == "html")
        .select(*CATEGORY_KEY, "url")
    )


def _link_graph(tables: Tables) -> tuple[DataFrame, DataFrame]:
    """Return the nodes (current pages with a numeric ``node`` ID) and distinct edges, excluding self-loops."""
    anchor = Selector("a")
    pages = extract_fields(
        current_pages(tables["captured_pages"], showing=[anchor]),
        hrefs=attributes(anchor, "href"),
    )
    pages = stage(pages.withColumn("node", F.monotonically_increasing_id()))
    links = pages.select(
        F.col("node").alias("src"), F.explode(F.array_distinct("hrefs")).alias("url")
    )
    edges = salted_join(
        links,
        pages.select("url", F.col("node").alias("dst")),
        ["url"],
        spread_by=["src"],
        how="inner",
    )
    return pages.select("node", "url"), stage(
        edges.filter(F.col("src") != F.col("dst")).select("src", "dst")
    )


def follow_listing_pagination(
    spark: SparkSession, data_dir: str, markup: MarkupConfig = MarkupConfig()
) -> DataFrame:
    """Return every product link of each HTML category, following pagination until it ends or hits a cycle."""
    tables = Tables(spark, data_dir)
    captures = current_pages(
        tables["captured_pages"], showing=[markup.product_link, markup.next_link]
    )
    extracted = extract_fields(
        captures,
        hrefs=attributes(markup.product_link, "href"),
        next=attributes(markup.next_link, "href"),
    )
    pages = stage(
        extracted.select(
            "url", links_to_follow("hrefs", markup), links_to_follow("next", markup)
        )
    )
    next_edges = pages.select(
        F.col("url").alias("src"), F.get("next", 0).alias("dst")
    ).filter(F.isnotnull("dst"))
    targets = stage(_read_listing_targets(tables).withColumnRenamed("url", "start"))
    chains = follow_chains(targets, next_edges).withColumnRenamed("node", "url")
    # A chain may end at a URL with no captured page. It has no products, so the inner join can drop it.
    chain_pages = salted_join(chains, pages, ["url"], spread_by=["start"], how="inner")
    category_pages = salted_join(
        targets, chain_pages, ["start"], spread_by=CATEGORY_KEY, how="inner"
    )
    links = category_pages.select(
        *CATEGORY_KEY,
        F.col("distance").alias("page_no"),
        F.posexplode("hrefs").alias("pos", "href"),
    )
    numbered = number_rows(links, CATEGORY_KEY, ["page_no", "pos"])
    return numbered.select(
        *CATEGORY_KEY, F.col("rank").alias("item_pos"), "page_no", "href"
    )


def resolve_relative_links(
    spark: SparkSession, data_dir: str, markup: MarkupConfig = MarkupConfig()
) -> DataFrame:
    """Return each relative listing link with its resolved ``url`` and the resulting ``article`` or reject ``reason``.

    Collection looks up links verbatim, so these are the products that ``MarkupConfig.resolve_links`` would add.
    """
    tables = Tables(spark, data_dir)
    listings = discover(tables, ["html"], replace(markup, resolve_links=False))
    links = listings.select(
        *CATEGORY_KEY, "url", F.posexplode("items").alias("item_pos", "href")
    )
    columns = {
        "item_pos": F.col("item_pos").cast("long"),
        "url": resolve_url(F.col("url"), F.col("href")),
    }
    relative_links = stage(
        links.withColumns(columns).filter(F.col("url") != F.col("href"))
    )
    outcomes = follow_links(
        relative_links.select(*ITEM_KEY, F.col("url").alias("href")),
        tables["captured_pages"],
        markup,
    )
    return relative_links.join(outcomes, ITEM_KEY).select(
        *ITEM_KEY, "href", "url", "article", "reason"
    )


def crawl_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each page's link distance from the nearest configured listing, or null if it is unreachable."""
    tables = Tables(spark, data_dir)
    nodes, edges = _link_graph(tables)
    roots = nodes.join(
        _read_listing_targets(tables), "url", "left_semi"
    ).withColumnRenamed("url", "root")
    depths = nodes.join(find_nearest_roots(roots, edges), "node", "left")
    return depths.select("url", "depth", F.col("root").alias("root_url"))


def page_link_rank(
    spark: SparkSession, data_dir: str, iterations: int = 20
) -> DataFrame:
    """Compute the PageRank, in-degree and out-degree of each page, to prioritise refetching."""
    nodes, edges = _link_graph(Tables(spark, data_dir))
    for endpoint, degree_col in (("dst", "in_links"), ("src", "out_links")):
        nodes = nodes.join(
            edges.groupBy(endpoint).count().toDF("node", degree_col), "node", "left"
        ).fillna(0, degree_col)
    return nodes.join(page_rank(nodes, edges, iterations), "node").drop("node")
