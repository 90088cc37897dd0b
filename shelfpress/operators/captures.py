"""Deduplicate capture logs, in which each key is fetched repeatedly, to the latest capture per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfpress.operators.extract import candidate_tags
from shelfpress.schemas import ARTICLE_KEY, CATEGORY_KEY
from shelfpress.settings import Selector


def get_latest_captures(
    captures: DataFrame, keys: Sequence[str], id_column: str, columns: Sequence[str]
) -> DataFrame:
    """Return the given ``columns`` of the latest capture for each key. Ties go to the highest id.

    This uses an aggregate rather than a window, so each task pre-aggregates before the shuffle and even a
    heavily skewed key sends only one row per task. It also works on streaming DataFrames.
    """
    latest = F.max_by(F.struct(*columns), F.struct("fetched_at", id_column))
    return captures.groupBy(*keys).agg(latest.alias("latest")).select(*keys, "latest.*")


def current_pages(
    pages: DataFrame,
    columns: Sequence[str] = ("html",),
    showing: Sequence[Selector] = (),
) -> DataFrame:
    """Return the latest page with non-null HTML for each URL, regardless of status.

    Callers that need only the attributes of certain elements can pass their selectors in ``showing``. Each page
    is then pruned to those start tags before the sort and shuffle.
    """
    html = F.col("html")
    non_null_pages = pages.filter(html.isNotNull())
    if showing:
        non_null_pages = non_null_pages.withColumn(
            "html", candidate_tags(html, showing)
        )
    return get_latest_captures(non_null_pages, ["url"], "page_id", columns)


def get_latest_searches(
    responses: DataFrame, columns: Sequence[str] = ("body",)
) -> DataFrame:
    """Return the latest search response with a non-null body for each category, even if it is malformed."""
    return get_latest_captures(
        responses.filter(F.col("body").isNotNull()),
        CATEGORY_KEY,
        "response_id",
        columns,
    )


def get_latest_details(
    responses: DataFrame, columns: Sequence[str] = ("body",)
) -> DataFrame:
    """Return the latest detail response with a non-null body for each article, even if it is malformed."""
    return get_latest_captures(
        responses.filter(F.col("body").isNotNull()), ARTICLE_KEY, "detail_id", columns
    )


def get_latest_images(
    images: DataFrame, columns: Sequence[str] = ("mime", "content")
) -> DataFrame:
    """Return the latest non-null image for each URL. Select ``n_bytes`` to get its size without the content."""
    non_null_images = images.filter(F.col("content").isNotNull())
    return get_latest_captures(
        non_null_images.withColumn("n_bytes", F.length("content").cast("long")),
        ["url"],
        "image_id",
        columns,
    )
