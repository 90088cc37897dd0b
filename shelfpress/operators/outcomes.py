"""Build *outcomes* from discovered items: one row per item, holding either a product or a rejection reason.

HTML and JSON shops produce the same schema, so their outcomes can be stored in one table.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfpress.functions.text import NO_COLOUR, serialize_field
from shelfpress.operators.captures import current_pages
from shelfpress.operators.details import choose_galleries, enrich_hits, has_gallery_urls
from shelfpress.operators.discovery import count_discovered
from shelfpress.operators.lookup import salted_join, prefilter_captures
from shelfpress.operators.product_pages import parse_product_pages
from shelfpress.operators.translations import (
    explode_source_texts,
    translate_products,
    translation_table,
)
from shelfpress.schemas import CATEGORY_KEY, ITEM_KEY, LAYOUTS, PRODUCT_FIELDS
from shelfpress.settings import MarkupConfig
from shelfpress.workspace import materialize

logger = logging.getLogger(__name__)


class IncompleteCollectionError(RuntimeError):
    """Raised when a category's product and reject counts do not add up to its discovered item count."""


def _as_outcomes(items: DataFrame, kind: str) -> DataFrame:
    is_valid = F.col("reason").isNull()
    fields = [
        (F.when(is_valid, F.col(name)) if name in LAYOUTS[kind] else F.lit(None))
        .cast(data_type)
        .alias(name)
        for name, data_type in PRODUCT_FIELDS.items()
    ]
    return items.select(*ITEM_KEY, *fields, "reason")


def validate_links(
    links: DataFrame, pages: DataFrame, markup: MarkupConfig = MarkupConfig()
) -> DataFrame:
    """Join each link to the parsed current page at its ``url`` and set a rejection ``reason`` on invalid rows."""
    links = links.withColumnRenamed("href", "url")
    items = salted_join(
        links,
        current_pages(prefilter_captures(pages, links, ["url"])),
        on=["url"],
        spread_by=ITEM_KEY,
        load=lambda requested_pages: parse_product_pages(
            requested_pages, markup=markup
        ),
    )
    reason = (
        F.when(F.col("url").isNull(), "href_missing")
        .when(F.col("photos").isNull(), "page_missing")
        .when(F.col("article").isNull(), "article_missing")
        .when(F.col("photo_src_missing"), "photo_src_missing")
    )
    return items.withColumns({"colours": F.lit(NO_COLOUR), "reason": reason})


def follow_links(
    links: DataFrame, pages: DataFrame, markup: MarkupConfig = MarkupConfig()
) -> DataFrame:
    """Return each link's untranslated outcome, using the current page whose URL exactly matches its ``href``."""
    return _as_outcomes(validate_links(links, pages, markup), "html")


def collect_links(
    links: DataFrame,
    pages: DataFrame,
    translation_pages: DataFrame,
    markup: MarkupConfig = MarkupConfig(),
) -> DataFrame:
    """Return the outcomes of an HTML shop's links, translated using the captured responses for one language pair."""
    outcomes = materialize(follow_links(links, pages, markup))
    translations = translation_table(
        prefilter_captures(
            translation_pages, explode_source_texts(outcomes), ["source_text"]
        ),
        markup,
    )
    return translate_products(outcomes, translations).drop("n_changed")


def validate_hits(
    hits: DataFrame,
    details: DataFrame,
    pages: DataFrame,
    shops: DataFrame,
    markup: MarkupConfig = MarkupConfig(),
) -> DataFrame:
    """Enrich each hit with its detail response and ``gallery``, and set a rejection ``reason`` on invalid rows."""
    items = choose_galleries(
        materialize(enrich_hits(hits, details, shops)), pages, ITEM_KEY, markup
    )
    reason = (
        F.when(F.col("article").isNull(), "key_missing")
        .when(~has_gallery_urls(), "detail_missing")
        .otherwise(F.col("reason"))
    )
    return items.withColumn("reason", reason)


def collect_hits(
    hits: DataFrame,
    details: DataFrame,
    pages: DataFrame,
    shops: DataFrame,
    markup: MarkupConfig = MarkupConfig(),
) -> DataFrame:
    """Return the outcomes of a JSON shop's hits. A valid product requires a detail response and at least one photo."""
    return _as_outcomes(validate_hits(hits, details, pages, shops, markup), "json")


def select_products(outcomes: DataFrame) -> DataFrame:
    return outcomes.filter(F.col("reason").isNull()).drop("reason")


def select_rejects(outcomes: DataFrame) -> DataFrame:
    return outcomes.filter(F.col("reason").isNotNull()).select(*ITEM_KEY, "reason")


def encode_list_fields(
    products: DataFrame, fields: Sequence[str] = tuple(PRODUCT_FIELDS)
) -> DataFrame:
    """Select the item key and the given fields, serializing each array to a string."""
    return products.select(
        *ITEM_KEY, *(serialize_field(name).alias(name) for name in fields)
    )


def check_completeness(discovery: DataFrame, outcomes: DataFrame) -> None:
    """Raise if any category's outcome count differs from its discovered item count; otherwise log the run totals."""
    counts = outcomes.groupBy(*CATEGORY_KEY).agg(
        F.count("*").alias("n_outcomes"), F.count("reason").alias("n_rejects")
    )
    reconciliation = (
        count_discovered(discovery).join(counts, CATEGORY_KEY, "full").fillna(0)
    )
    mismatched_key = F.when(
        F.col("n_discovered") != F.col("n_outcomes"), F.struct(*CATEGORY_KEY)
    )
    n_items, n_rejects, example = reconciliation.agg(
        F.sum("n_discovered"), F.sum("n_rejects"), F.min(mismatched_key)
    ).first()
    if example:
        raise IncompleteCollectionError(
            f"Products and rejects differ from the discovered items, as in {example}."
        )
    logger.info(
        "Of %d discovered items, %d were rejected.", n_items or 0, n_rejects or 0
    )
