"""Parse the JSON shops' API responses: hits from search responses and products from detail responses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfpress.functions import json_values as J
from shelfpress.functions.text import MISSING, article_key

# The keys of a hit or product object used during collection; all others are dropped before any shuffle.
PRODUCT_KEYS = ["style_ref", "color", "title", "subtitle", "sizeAndFit", "url", "code"]


def hit_values(body: Column) -> Column:
    """Return the ``results[0].hits`` array of a search response, or null if the body is invalid or lacks it."""
    return J.get_field_elements(
        F.get(J.get_field_elements(J.parse(body), "results"), 0), "hits"
    )


def product_members(value: Column) -> Column:
    """Return the ``PRODUCT_KEYS`` entries of a hit or product, or null if the value is not a JSON object."""
    return F.filter(J.members(value), lambda entry: entry["key"].isin(PRODUCT_KEYS))


def detail_members(document: Column) -> Column:
    """Return the ``product_members`` of the object at ``data.product`` in a parsed detail response."""
    return product_members(J.get_field(J.get_field(document, "data"), "product"))


def member_text(entries: Column, key: str) -> Column:
    """Return the value of ``key`` as text, or null if it is absent or null."""
    return J.as_text(J.member(entries, key))


def _text_or_placeholder(entries: Column, key: str) -> Column:
    """Return the value of ``key`` as text, or ``--`` if the key is absent. An explicit null stays null."""
    return F.when(J.has_key(entries, key), member_text(entries, key)).otherwise(MISSING)


def with_hit_fields(df: DataFrame, entries: Column) -> DataFrame:
    """Add ``members`` and the ``article``, ``title``, ``subtitle`` and ``colours`` columns derived from it."""
    members = F.col("members")
    colour = F.col("_colour")
    fields = {
        "article": article_key(
            member_text(members, "style_ref"), member_text(colour, "code")
        ),
        "title": _text_or_placeholder(members, "title"),
        "subtitle": _text_or_placeholder(members, "subtitle"),
        "colours": _text_or_placeholder(colour, "group"),
    }
    parsed = df.withColumn("members", J.evaluate_once(entries))
    parsed = parsed.withColumn(
        "_colour", J.evaluate_once(J.members(J.member(members, "color")))
    )
    return parsed.withColumns(fields).drop("_colour")


def unpack_hits(
    responses: DataFrame, hits: Column, passthrough_cols: list[str]
) -> DataFrame:
    """Explode ``hits`` into one row per hit, with ``item_pos`` and the columns added by ``with_hit_fields``."""
    items = responses.select(
        *passthrough_cols, F.posexplode(hits).alias("item_pos", "hit")
    )
    items = items.withColumn("item_pos", F.col("item_pos").cast("long"))
    return with_hit_fields(items, product_members(F.col("hit"))).drop("hit")
