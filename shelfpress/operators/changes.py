"""Change detection between two versions of the catalogue, by category, article and document."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfpress.functions.names import document_name
from shelfpress.functions.text import serialize_field
from shelfpress.operators.lookup import salted_join
from shelfpress.operators.render import CARD_FIELDS
from shelfpress.schemas import (
    ARTICLE_KEY,
    CATEGORY_KEY,
    DOCUMENT_KEY,
    ITEM_KEY,
    PRODUCT_FIELDS,
)

COMPARED_FIELDS = [name for name in PRODUCT_FIELDS if name != "article"]


def flag_selected_categories(
    products: DataFrame, categories: DataFrame, key: Sequence[str] = ITEM_KEY
) -> DataFrame:
    """Add a ``selected`` flag for rows whose category is in ``categories``. For non-product rows, pass their ``key``."""
    flags = categories.select(*CATEGORY_KEY, F.lit(True).alias("selected"))
    joined = salted_join(products, flags, CATEGORY_KEY, spread_by=key)
    return joined.withColumn("selected", F.col("selected").isNotNull())


def compare_articles(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return one row per added article, removed article and changed field within each category.

    Duplicate articles within a category are deduplicated to their first entry.
    """
    join_key = [*CATEGORY_KEY, "article"]
    serialized_fields = F.struct(
        *(serialize_field(name).alias(name) for name in COMPARED_FIELDS)
    )

    def get_first_entries(products: DataFrame, side: str) -> DataFrame:
        return products.groupBy(*join_key).agg(
            F.min_by(serialized_fields, "item_pos").alias(side)
        )

    def build_change(
        field: str, change_type: str, old_value: Column, new_value: Column
    ) -> Column:
        return F.struct(
            F.lit(field).alias("field"),
            F.lit(change_type).alias("change"),
            old_value.alias("old_value"),
            new_value.alias("new_value"),
        )

    article = F.col("article")
    null_string = F.lit(None).cast("string")
    field_comparisons = F.array(
        *(
            build_change(name, "changed", F.col("old")[name], F.col("new")[name])
            for name in COMPARED_FIELDS
        )
    )
    changes = (
        F.when(
            F.isnull("old"),
            F.array(build_change("article", "added", null_string, article)),
        )
        .when(
            F.isnull("new"),
            F.array(build_change("article", "removed", article, null_string)),
        )
        .otherwise(
            F.filter(
                field_comparisons,
                lambda change: ~change["old_value"].eqNullSafe(change["new_value"]),
            )
        )
    )
    return (
        get_first_entries(old, "old")
        .join(get_first_entries(new, "new"), join_key, "full")
        .select(*join_key, F.inline(changes))
    )


def compare_documents(old: DataFrame, new: DataFrame) -> DataFrame:
    """Compare old and new chunked products and return the ``action`` required for each document.

    Products are compared by position, so a whole document is never collected into one row.
    """
    join_key = [*DOCUMENT_KEY, "chunk_pos"]
    card = F.struct(*CARD_FIELDS)
    joined = old.select(*join_key, card.alias("old")).join(
        new.select(*join_key, card.alias("new")), join_key, "full"
    )
    documents = joined.groupBy(*DOCUMENT_KEY).agg(
        F.count("old").alias("old_records"),
        F.count("new").alias("new_records"),
        F.bool_and(F.col("old").eqNullSafe(F.col("new"))).alias("equal"),
    )
    action = (
        F.when(F.col("old_records") == 0, "created")
        .when(F.col("new_records") == 0, "deleted")
        .when(F.col("equal"), "unchanged")
        .otherwise("rewritten")
    )
    file_name = document_name(*DOCUMENT_KEY).alias("file_name")
    return documents.select(
        *DOCUMENT_KEY, file_name, action.alias("action"), "old_records", "new_records"
    )


def add_unchanged_categories(changes: DataFrame, categories: DataFrame) -> DataFrame:
    """Mark documents outside ``categories`` as unchanged.

    Use this on a ``compare_documents`` result whose new side contained only those categories.
    """
    is_selected = F.col("selected")
    fields = {
        "action": F.when(is_selected, F.col("action")).otherwise("unchanged"),
        "new_records": F.when(is_selected, F.col("new_records")).otherwise(
            F.col("old_records")
        ),
    }
    return (
        flag_selected_categories(changes, categories, DOCUMENT_KEY)
        .withColumns(fields)
        .select(*changes.columns)
    )


def get_latest_per_article(products: DataFrame, timestamp_column: str) -> DataFrame:
    """Return the latest record for each shop and article. Ties go to the first by category and position."""
    record = F.struct(
        "category",
        "item_pos",
        *COMPARED_FIELDS,
        F.col(timestamp_column).alias("seen_at"),
    )
    latest = F.min_by(
        record, F.struct(-F.unix_micros(timestamp_column), "category", "item_pos")
    )
    return (
        products.groupBy(*ARTICLE_KEY)
        .agg(latest.alias("record"))
        .select(*ARTICLE_KEY, "record.*")
    )


def merge_articles(master: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert ``batch`` into ``master``, returning each article's latest record and the ``action`` taken.

    Both inputs have the schema produced by ``get_latest_per_article``.
    """
    record = F.struct(*master.drop(*ARTICLE_KEY).columns)
    joined = master.select(*ARTICLE_KEY, record.alias("old")).join(
        batch.select(*ARTICLE_KEY, record.alias("new")), ARTICLE_KEY, "full"
    )
    action = (
        F.when(F.isnull("old"), "inserted")
        .when(F.isnull("new"), "retained")
        .when(F.col("new.seen_at") > F.col("old.seen_at"), "updated")
        .otherwise("stale")
    )
    latest_record = F.when(action.isin("inserted", "updated"), F.col("new")).otherwise(
        F.col("old")
    )
    return joined.withColumns({"action": action, "record": latest_record}).select(
        *ARTICLE_KEY, "action", "record.*"
    )
