"""Build a lookup table from captured translation responses and use it to translate products."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfpress.functions.text import MISSING
from shelfpress.operators.extract import extract_fields, first_text
from shelfpress.operators.lookup import salted_join
from shelfpress.schemas import ITEM_KEY, TRANSLATION_KEY
from shelfpress.settings import MarkupConfig

TRANSLATED_FIELDS = ("title", "subtitle", "more_details", "materials")


def filter_by_language_pair(
    captures: DataFrame, source: str = "en", target: str = "ru"
) -> DataFrame:
    """Filter translation requests to one language pair."""
    return captures.filter(
        (F.col("src_lang") == source) & (F.col("dst_lang") == target)
    )


def parse_translation_responses(
    captures: DataFrame, markup: MarkupConfig = MarkupConfig()
) -> DataFrame:
    """Replace ``html`` with the extracted ``translated_text`` and a ``blocked`` flag.

    A blocked request returned a page without a translation; a failed request returned no page at all.
    """
    flagged = captures.withColumn("blocked", F.col("html").isNotNull())
    responses = extract_fields(flagged, translated_text=first_text(markup.translation))
    return responses.withColumn(
        "blocked", F.col("blocked") & F.col("translated_text").isNull()
    )


def latest_translation() -> Column:
    """Aggregate ``parse_translation_responses`` rows to the latest successful response, or null if there is none.

    A blocked or failed request never overwrites an earlier translation.
    """
    response = F.struct("fetched_at", "translation_id", "translated_text")
    return F.max(F.when(F.col("translated_text").isNotNull(), response))


def get_requested_texts(
    captures: DataFrame, markup: MarkupConfig = MarkupConfig()
) -> DataFrame:
    """Return every requested text with the ``translated_text`` and ``translation_id`` of its latest successful response."""
    latest_responses = (
        parse_translation_responses(captures, markup)
        .groupBy(*TRANSLATION_KEY)
        .agg(latest_translation().alias("answer"))
    )
    return latest_responses.select(
        *TRANSLATION_KEY, "answer.translated_text", "answer.translation_id"
    )


def translation_table(
    captures: DataFrame, markup: MarkupConfig = MarkupConfig()
) -> DataFrame:
    """Return the rows of ``get_requested_texts`` that have a translation."""
    return get_requested_texts(captures, markup).filter(
        F.col("translated_text").isNotNull()
    )


def translatable_texts() -> Column:
    """Return an array of a product's title, subtitle and list items, in that order."""
    list_columns = (
        F.coalesce(name, F.array()) for name in ("more_details", "materials")
    )
    return F.concat(F.array("title", "subtitle"), *list_columns)


def explode_source_texts(products: DataFrame) -> DataFrame:
    """Return one row per product and distinct ``source_text`` to translate."""
    source_texts = products.select(
        *ITEM_KEY,
        F.explode(F.array_distinct(translatable_texts())).alias("source_text"),
    )
    return source_texts.filter(F.col("source_text") != MISSING)


def translate_products(products: DataFrame, translations: DataFrame) -> DataFrame:
    """Translate each of the ``translatable_texts`` by exact match, and count the changed texts in ``n_changed``.

    ``translations`` must hold a single language pair. Unmatched text and the ``--`` placeholder are left unchanged.
    All four fields share one lookup join and are reassembled by position, so lists can be of any length.
    """
    source_texts = products.select(
        *ITEM_KEY, F.posexplode(translatable_texts()).alias("place", "source_text")
    )
    lookup = translations.filter(F.col("source_text") != MISSING).select(
        "source_text", "translated_text"
    )
    indexed_text = F.struct(
        "place", F.coalesce("translated_text", "source_text").alias("text")
    )
    translated_texts = (
        salted_join(source_texts, lookup, on=["source_text"], spread_by=ITEM_KEY)
        .groupBy(*ITEM_KEY)
        .agg(
            F.sort_array(F.collect_list(indexed_text))["text"].alias("_texts"),
            F.count_if(F.col("translated_text") != F.col("source_text"))
            .cast("int")
            .alias("n_changed"),
        )
    )
    n_details = F.array_size("more_details")
    n_materials = F.array_size("materials")
    fields = {
        "title": F.col("_texts")[0],
        "subtitle": F.col("_texts")[1],
        "more_details": F.slice("_texts", 3, n_details),
        "materials": F.slice(
            "_texts", 3 + F.coalesce(n_details, F.lit(0)), n_materials
        ),
    }
    return products.join(translated_texts, ITEM_KEY).withColumns(fields).drop("_texts")
