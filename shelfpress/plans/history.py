"""Jobs that track changes in details, listings and search results between consecutive captures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfpress.functions import json_values as J
from shelfpress.operators.assortment import (
    target_listing_key,
    compute_offer_periods,
    page_snapshots,
    search_snapshots,
)
from shelfpress.operators.discovery import extract_distinct_links
from shelfpress.operators.hits import (
    detail_members,
    hit_values,
    member_text,
    unpack_hits,
)
from shelfpress.operators.lookup import salted_join, prefilter_captures
from shelfpress.operators.ordering import number_rows, number_runs, with_offset_columns
from shelfpress.plans.discover import read_targets
from shelfpress.schemas import ARTICLE_KEY, CATEGORY_KEY
from shelfpress.settings import MarkupConfig
from shelfpress.sources.tables import Tables
from shelfpress.workspace import materialize, resolve_output_folder, write_table


def detail_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write ``history``, an SCD Type 2 table of each article's code, URL and size text.

    Consecutive responses with the same values form one version. Each article's latest version has a null ``valid_to``.
    """
    responses = Tables(spark, data_dir).on_all_cores("detail_responses")
    parsed = responses.withColumn(
        "members", J.evaluate_once(detail_members(J.parse(F.col("body"))))
    )
    tracked_fields = {"code": "code", "url": "url", "size_text": "sizeAndFit"}
    order_by = ["fetched_at", "detail_id"]
    observations = parsed.filter(F.isnotnull("members")).select(
        *ARTICLE_KEY,
        *order_by,
        *(
            member_text(F.col("members"), key).alias(name)
            for name, key in tracked_fields.items()
        ),
    )
    runs = number_runs(
        observations.distinct(), ARTICLE_KEY, order_by, list(tracked_fields)
    )
    versions = runs.groupBy(
        *ARTICLE_KEY, F.col("run").cast("int").alias("version"), *tracked_fields
    ).agg(F.min("fetched_at").alias("valid_from"), F.count("*").alias("n_observations"))
    history = with_offset_columns(
        materialize(versions), ARTICLE_KEY, "version", 1, valid_to="valid_from"
    )
    return write_table(
        history.select(
            *ARTICLE_KEY,
            "version",
            *tracked_fields,
            "valid_from",
            "valid_to",
            "n_observations",
        ),
        resolve_output_folder(spark, output, "detail_history") / "history",
    )


def listing_churn(
    spark: SparkSession, data_dir: str, markup: MarkupConfig = MarkupConfig()
) -> DataFrame:
    """Count the product links added and removed in each listing capture since the previous one.

    Captures without links are skipped, so a failed fetch or an error page is not mistaken for a sold-out listing.
    """
    pages = (
        Tables(spark, data_dir)
        .on_all_cores("captured_pages")
        .select("page_id", "url", "fetched_at", "html")
    )
    snapshots = (
        extract_distinct_links(pages, markup).filter(F.size("links") > 0).distinct()
    )
    ranked = number_rows(snapshots, ["url"], ["fetched_at", "page_id"])
    with_previous = with_offset_columns(
        ranked, ["url"], "rank", -1, previous_page_id="page_id", previous_links="links"
    )
    return with_previous.select(
        *("page_id", "url", "fetched_at"),
        F.array_size("links").cast("long").alias("n_links"),
        "previous_page_id",
        F.array_size(F.array_except("links", "previous_links"))
        .cast("long")
        .alias("n_added"),
        F.array_size(F.array_except("previous_links", "links"))
        .cast("long")
        .alias("n_removed"),
    )


def assortment_history(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    markup: MarkupConfig = MarkupConfig(),
) -> DataFrame:
    """Write ``assortment``: the periods in which each link or article was on offer in each target's category.

    Late-arriving captures are included. A period ends at the first readable capture that lacks its item, and that
    capture's timestamp becomes ``delisted_at``. Failed and unreadable captures never close a period. Only an item's
    latest period can be open.
    """
    tables = Tables(spark, data_dir)
    targets = materialize(
        read_targets(tables).select(*CATEGORY_KEY, "url", target_listing_key())
    )
    pages = prefilter_captures(tables.on_all_cores("captured_pages"), targets, ["url"])
    responses = prefilter_captures(
        tables.on_all_cores("search_responses"), targets, CATEGORY_KEY
    )
    periods = materialize(
        compute_offer_periods(
            page_snapshots(pages, markup).unionByName(search_snapshots(responses))
        )
    )
    history = salted_join(
        periods, targets, ["listing"], spread_by=["item", "period"], how="inner"
    )
    return write_table(
        history.select(*CATEGORY_KEY, *periods.drop("listing").columns),
        resolve_output_folder(spark, output, "assortment_history") / "assortment",
    )


def search_rank_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each article's position in the two latest readable search responses of its category."""
    responses = Tables(spark, data_dir)["search_responses"].dropDuplicates(
        ["response_id"]
    )
    readable = responses.withColumn(
        "hits", J.evaluate_once(hit_values(F.col("body")))
    ).filter(F.isnotnull("hits"))
    # The limit is applied in each task before the shuffle, so the window never processes a whole category.
    category_window = Window.partitionBy(*CATEGORY_KEY)
    recency_rank = F.row_number().over(
        category_window.orderBy(F.desc("fetched_at"), F.desc("response_id"))
    )
    latest = readable.withColumn("age", recency_rank).filter(F.col("age") <= 2)
    response_pairs = latest.withColumn(
        "n_responses", F.count("*").over(category_window)
    ).filter(F.col("n_responses") == 2)

    hits = unpack_hits(response_pairs, F.col("hits"), [*CATEGORY_KEY, "age"]).filter(
        F.isnotnull("article")
    )
    positions = hits.groupBy(*CATEGORY_KEY, "article").agg(
        F.min(F.when(F.col("age") == 2, F.col("item_pos"))).alias("old_pos"),
        F.min(F.when(F.col("age") == 1, F.col("item_pos"))).alias("new_pos"),
    )
    old_pos = F.col("old_pos")
    new_pos = F.col("new_pos")
    movement = (
        F.when(old_pos.isNull(), "entered")
        .when(new_pos.isNull(), "left")
        .when(new_pos < old_pos, "up")
        .when(new_pos > old_pos, "down")
        .otherwise("same")
    )
    return positions.withColumn("movement", movement)
