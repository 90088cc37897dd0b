"""Jobs on the image store, the largest table. Binary content is reduced to metadata before any shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfpress.functions.images import (
    base64_length,
    image_format,
    is_complete,
    image_dimensions,
)
from shelfpress.operators.captures import get_latest_images, get_latest_captures
from shelfpress.operators.images import explode_photos, filter_referenced_images
from shelfpress.operators.lookup import salted_join, prefilter_captures
from shelfpress.schemas import CATEGORY_KEY, ITEM_KEY
from shelfpress.sources.tables import Tables
from shelfpress.workspace import materialize, resolve_output_folder, write_table


def image_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each current image's format and dimensions, and whether it is complete and matches its MIME type."""
    content = F.col("content")
    detected_format = F.col("format")
    images = Tables(spark, data_dir)["captured_images"].withColumn(
        "format", image_format(content)
    )
    metadata_cols = {
        "size": image_dimensions(content, detected_format),
        "complete": is_complete(content, detected_format),
        "mime_matches": (detected_format != "other")
        & F.lower("mime").eqNullSafe(F.concat(F.lit("image/"), detected_format)),
    }
    return get_latest_images(
        images.withColumns(metadata_cols), ["n_bytes", "format", *metadata_cols]
    ).select(
        *("url", "n_bytes", "format"),
        F.get("size", 0).alias("width"),
        F.get("size", 1).alias("height"),
        *("complete", "mime_matches"),
    )


def image_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per category, the number of photos without an image and the total base64 length in its documents."""
    tables = Tables(spark, data_dir)
    photos = tables["stored_products"].select(
        *ITEM_KEY, F.explode_outer("photos").alias("url")
    )
    photo_sizes = salted_join(
        photos,
        get_latest_images(tables["captured_images"], ["n_bytes"]),
        ["url"],
        spread_by=ITEM_KEY,
    )
    product_stats = photo_sizes.groupBy(*ITEM_KEY).agg(
        F.count("url").alias("n_photos"),
        F.count("n_bytes").alias("n_images"),
        F.sum(base64_length(F.col("n_bytes"))).alias("base64_chars"),
    )
    return product_stats.groupBy(*CATEGORY_KEY).agg(
        F.count("*").alias("n_products"),
        F.sum("n_photos").alias("n_photos"),
        F.sum(F.col("n_photos") - F.col("n_images")).alias("n_missing"),
        F.count_if(F.col("n_images") == 0).alias("n_bare_products"),
        F.coalesce(F.sum("base64_chars"), F.lit(0)).alias("base64_chars"),
    )


def prune_image_store(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a new image store with only the current images referenced by a stored product.

    Returns a ``verdict`` for every capture: failed, superseded, unreferenced or keep.
    """
    tables = Tables(spark, data_dir)
    images = tables["captured_images"]
    photo_refs = explode_photos(tables["stored_products"])
    candidates = get_latest_images(
        prefilter_captures(images, photo_refs, ["url"]), images.drop("url").columns
    )
    referenced_images = filter_referenced_images(candidates, tables["stored_products"])
    write_table(
        referenced_images.select(*images.columns),
        resolve_output_folder(spark, output, "prune_image_store") / "kept_images",
    )

    n_bytes = F.length("content").cast("long").alias("n_bytes")
    captures = materialize(
        images.select("image_id", "url", "fetched_at", n_bytes).distinct()
    )
    latest = get_latest_captures(
        captures.filter(F.isnotnull("n_bytes")), ["url"], "image_id", ["image_id"]
    )
    url_lookup = latest.toDF("url", "current_id").join(
        photo_refs.groupBy("url").count(), "url", "left"
    )
    verdict = (
        F.when(F.isnull("n_bytes"), "failed")
        .when(F.col("image_id") != F.col("current_id"), "superseded")
        .when(F.isnull("count"), "unreferenced")
        .otherwise("keep")
    )
    return salted_join(captures, url_lookup, ["url"], spread_by=["image_id"]).select(
        "image_id",
        "url",
        F.coalesce("n_bytes", F.lit(0)).alias("n_bytes"),
        verdict.alias("verdict"),
    )


def duplicate_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find URLs whose current images have identical content, and map each to a canonical URL."""
    images = Tables(spark, data_dir)["captured_images"].withColumn(
        "content_sha256", F.sha2("content", 256)
    )
    latest = materialize(
        get_latest_images(images, ["content_sha256", "n_bytes"]).filter(
            F.col("n_bytes") > 0
        )
    )
    hash_groups = latest.groupBy("content_sha256").agg(
        F.min("url").alias("canonical_url"), F.count("*").alias("n_urls")
    )
    duplicates = salted_join(
        latest,
        hash_groups.filter(F.col("n_urls") > 1),
        ["content_sha256"],
        spread_by=["url"],
        how="inner",
    )
    return duplicates.select(
        "url", "canonical_url", "content_sha256", "n_bytes", "n_urls"
    )
