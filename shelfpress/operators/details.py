"""Parse product detail responses from JSON shops and the photo galleries they link to."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfpress.functions import json_values as J
from shelfpress.functions.names import fallback_url, primary_url
from shelfpress.functions.text import clean_size_text
from shelfpress.operators.captures import get_latest_details, current_pages
from shelfpress.operators.extract import attributes, extract_fields
from shelfpress.operators.hits import detail_members, member_text, with_hit_fields
from shelfpress.operators.lookup import salted_join, prefilter_captures
from shelfpress.schemas import ARTICLE_KEY, ITEM_KEY
from shelfpress.settings import MarkupConfig


def _with_detail_fields(df: DataFrame, shops: DataFrame, members: Column) -> DataFrame:
    """Add ``code``, both gallery URLs and the cleaned size text. All are null when ``members`` is null."""
    code = member_text(members, "code")
    base_url = F.col("base_url")
    size_text = clean_size_text(J.as_string(J.member(members, "sizeAndFit")))
    fields = {
        "code": code,
        "primary_url": primary_url(base_url, member_text(members, "url")),
        "fallback_url": fallback_url(base_url, code),
        "size_and_fit": F.when(members.isNotNull(), size_text),
    }
    return df.join(shops.select("site", "base_url"), "site", "left").withColumns(fields)


def parse_details(responses: DataFrame, shops: DataFrame) -> DataFrame:
    """Parse the latest detail response for each article. ``state`` is ``ok``, ``no_product`` or ``bad_json``."""
    body, members = F.col("body"), F.col("members")
    parsed = get_latest_details(responses).withColumn(
        "members", J.evaluate_once(detail_members(J.parse(body)))
    )
    state = (
        F.when(members.isNotNull(), "ok")
        .when(J.is_valid(body), "no_product")
        .otherwise("bad_json")
    )
    details = _with_detail_fields(parsed.withColumn("state", state), shops, members)
    return details.select(
        *ARTICLE_KEY, "state", "code", "primary_url", "fallback_url", "size_and_fit"
    )


def enrich_hits(hits: DataFrame, responses: DataFrame, shops: DataFrame) -> DataFrame:
    """Merge each article's latest detail into its search hit. Detail values take precedence, even when null.

    ``hits`` must have ``article`` and ``members`` columns. The gallery URLs are null for hits with no matching detail.
    """
    joined = salted_join(
        hits.select(*ITEM_KEY, "article", "members"),
        get_latest_details(prefilter_captures(responses, hits, ARTICLE_KEY)),
        on=ARTICLE_KEY,
        spread_by=ITEM_KEY,
        load=lambda df: df.withColumn(
            "detail", detail_members(J.parse(F.col("body")))
        ).drop("body"),
    )
    merged = with_hit_fields(
        joined.withColumnRenamed("article", "hit_article"),
        F.concat("members", "detail"),
    )
    return _with_detail_fields(merged, shops, F.col("members")).select(
        *ITEM_KEY,
        F.col("hit_article").alias("article"),
        *(
            "title",
            "subtitle",
            "size_and_fit",
            "colours",
            "primary_url",
            "fallback_url",
        ),
    )


def has_gallery_urls() -> Column:
    return F.col("primary_url").isNotNull() & F.col("fallback_url").isNotNull()


def parse_galleries(
    pages: DataFrame, markup: MarkupConfig = MarkupConfig()
) -> DataFrame:
    """Replace ``html`` with ``sources``, an array of each gallery photo's ``src`` attribute (null if missing)."""
    return extract_fields(pages, sources=attributes(markup.gallery_photo, "src"))


def choose_galleries(
    items: DataFrame,
    pages: DataFrame,
    key: Sequence[str],
    markup: MarkupConfig = MarkupConfig(),
) -> DataFrame:
    """Add each item's ``photos`` and their source ``gallery``, or a ``reason`` if it has none.

    The page at ``fallback_url`` is used only when the page at ``primary_url`` exists and has no gallery.
    Both URLs are resolved in a single lookup, so the pages are scanned and parsed once.
    """
    urls_by_role = F.create_map(
        F.lit("primary"), "primary_url", F.lit("fallback"), "fallback_url"
    )
    item_urls = items.select(*key, F.explode(urls_by_role).alias("role", "url"))
    matched_pages = salted_join(
        item_urls,
        current_pages(
            prefilter_captures(pages, item_urls, ["url"]),
            showing=[markup.gallery_photo],
        ),
        on=["url"],
        spread_by=key,
        how="inner",
        load=lambda df: parse_galleries(df, markup),
    )
    galleries = matched_pages.groupBy(*key).agg(
        *(
            F.max(F.when(F.col("role") == role, F.col("sources"))).alias(role)
            for role in ("primary", "fallback")
        )
    )

    use_fallback = F.size("primary") == 0
    photos = F.when(use_fallback, F.coalesce("fallback", F.array())).otherwise(
        F.col("primary")
    )
    reason = (
        F.when(F.col("primary").isNull(), "page_missing")
        .when(F.exists(photos, F.isnull), "photo_src_missing")
        .when(F.size(photos) == 0, "no_photos")
    )
    fields = {
        "gallery": F.when(
            reason.isNull(), F.when(use_fallback, "fallback").otherwise("primary")
        ),
        "photos": F.when(reason.isNull(), photos),
        "reason": reason,
    }
    return (
        items.join(galleries, list(key), "left")
        .withColumns(fields)
        .drop("primary", "fallback")
    )
