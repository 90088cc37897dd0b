"""Round-trip validation of the handover between stages: detect data lost in the category files.

The file format is lossy. A list item that contains the separator is read back as two items, and apostrophes are
stripped from photo URLs, which breaks the image lookup. Editors need to know which products are affected before a
catalogue is printed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfpress.operators.lookup import salted_join, prefilter_captures
from shelfpress.operators.ordering import number_rows
from shelfpress.operators.targets import layout, with_shop_kind
from shelfpress.plans.category_files import deliver, load_records
from shelfpress.schemas import CATEGORY_KEY, ITEM_KEY, LAYOUTS, PRODUCT_FIELDS
from shelfpress.session import run_concurrently
from shelfpress.settings import ALL_SITES
from shelfpress.sources.category_csv import select_valid_products
from shelfpress.sources.tables import Tables
from shelfpress.workspace import (
    resolve_output_folder,
    get_report_folder,
    stage,
    write_table,
)


class IncompleteHandoverError(RuntimeError):
    """Raised when a delivered category is not read back with one record per product."""


def check_handover(manifest: DataFrame, records: DataFrame) -> None:
    """Raise unless every file in the manifest, even an empty one, was accepted and has the expected record count."""
    read_counts = (
        records.filter(F.isnull("problem"))
        .groupBy(*CATEGORY_KEY)
        .agg(F.count("item_pos").alias("n_read"))
    )
    counts = manifest.join(read_counts, CATEGORY_KEY, "left")
    if mismatch := counts.filter(
        ~F.col("n_records").eqNullSafe(F.col("n_read"))
    ).first():
        reason = (
            "it was not accepted"
            if mismatch.n_read is None
            else f"{mismatch.n_read} were read"
        )
        raise IncompleteHandoverError(
            f"{mismatch.path} was written with {mismatch.n_records} records, but {reason}."
        )


def _field_mismatches() -> Column:
    """Build an array of the layout fields whose ``stored`` and ``read`` values differ, each with both values."""

    def compare_field(name: str) -> Column:
        stored = F.col("stored")[name]
        read = F.col("read")[name]
        if PRODUCT_FIELDS[name] == "string":
            differs = F.coalesce(stored, F.lit("")) != F.coalesce(read, F.lit(""))
        else:
            differs = F.array_compact(F.coalesce(stored, F.array())) != F.coalesce(
                read, F.array()
            )
            stored, read = F.to_json(stored), F.to_json(read)
        in_layout = layout().isin(
            [kind for kind, field_names in LAYOUTS.items() if name in field_names]
        )
        mismatch = F.struct(
            F.lit(name).alias("field"),
            stored.alias("stored_value"),
            read.alias("read_value"),
        )
        return F.when(in_layout & differs, mismatch)

    return F.array_compact(F.array(*map(compare_field, PRODUCT_FIELDS)))


def compare_records(
    ranked_products: DataFrame, read_back: DataFrame, shops: DataFrame
) -> DataFrame:
    """Compare each product with the record read back at its ``rank``.

    ``alterations`` holds the field mismatches, and ``astray`` holds the photo URLs missing from the record.
    """
    fields = F.struct(*PRODUCT_FIELDS)
    stored = ranked_products.select(
        *ITEM_KEY, F.col("rank").alias("record_pos"), fields.alias("stored")
    )
    read = read_back.select(
        *CATEGORY_KEY, F.col("item_pos").alias("record_pos"), fields.alias("read")
    )
    pairs = with_shop_kind(stored.join(read, [*CATEGORY_KEY, "record_pos"]), shops)
    missing_photos = F.filter(
        "stored.photos", lambda url: ~F.array_contains("read.photos", url)
    )
    changed_photos = F.when(
        F.col("stored.photos") != F.col("read.photos"), missing_photos
    )
    return pairs.select(
        *ITEM_KEY,
        "record_pos",
        _field_mismatches().alias("alterations"),
        changed_photos.alias("astray"),
    )


def _count_lost_images(comparison: DataFrame, captures: DataFrame) -> DataFrame:
    missing_photos = comparison.select(*ITEM_KEY, F.explode("astray").alias("url"))
    fetched_urls = (
        prefilter_captures(captures, missing_photos, ["url"])
        .filter(F.isnotnull("content"))
        .select("url")
        .distinct()
    )
    lost_images = salted_join(
        missing_photos, fetched_urls, ["url"], spread_by=ITEM_KEY, how="inner"
    )
    return lost_images.groupBy(*ITEM_KEY).agg(F.count("*").alias("n_images_lost"))


def verify_catalog_handover(
    spark: SparkSession, data_dir: str, output: str | None = None, site: str = ALL_SITES
) -> DataFrame:
    """Deliver the stored products, read them back as publishing does, and reconcile every product.

    Returns each product with its record position, the names of its ``altered`` fields, and the number of photos that
    had an image before the round trip and lost it. Nulls are treated as empty, and null list items are ignored. The
    ``alterations`` report has both values of every altered field, with lists encoded as JSON. Raises
    ``IncompleteHandoverError`` if a category is not read back in full.
    """
    tables = Tables(spark, data_dir, site)
    folder = resolve_output_folder(spark, output, "verify_catalog_handover")

    def run_round_trip() -> DataFrame:
        manifest = deliver(tables, folder)
        records = load_records(tables, (folder / "delivery").path)
        check_handover(manifest, records)
        return select_valid_products(records)

    def rank_products() -> DataFrame:
        return number_rows(
            tables["stored_products"].select(*ITEM_KEY, *PRODUCT_FIELDS),
            CATEGORY_KEY,
            ["item_pos"],
        )

    comparison = stage(
        compare_records(
            *run_concurrently(spark, rank_products, run_round_trip), tables["shops"]
        )
    )
    write_table(
        comparison.select(*ITEM_KEY, F.inline("alterations")),
        get_report_folder(folder, site) / "alterations",
    )
    return comparison.join(
        _count_lost_images(comparison, tables["captured_images"]), ITEM_KEY, "left"
    ).select(
        *ITEM_KEY,
        "record_pos",
        F.array_join("alterations.field", ",").alias("altered"),
        F.coalesce("n_images_lost", F.lit(0)).alias("n_images_lost"),
    )
