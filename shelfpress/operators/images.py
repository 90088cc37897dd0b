"""Join product photo URLs to captured images."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfpress.operators.captures import get_latest_images
from shelfpress.operators.lookup import salted_payload_join, prefilter_captures
from shelfpress.schemas import ITEM_KEY


def explode_photos(products: DataFrame, keep: Sequence[str] = ITEM_KEY) -> DataFrame:
    """Return one row per non-null photo ``url``, with its ``photo_pos`` in the product's photo list."""
    photos = products.select(*keep, F.posexplode("photos").alias("photo_pos", "url"))
    return photos.filter(F.col("url").isNotNull())


def images_for(products: DataFrame, captures: DataFrame) -> DataFrame:
    """Return the latest images for the products' photos. Nearly all other captures are filtered out on read."""
    return get_latest_images(
        prefilter_captures(captures, explode_photos(products, keep=[]), ["url"])
    )


def join_photo_images(
    products: DataFrame, images: DataFrame, keep: Sequence[str] = ITEM_KEY
) -> DataFrame:
    """Inner join the output of ``explode_photos`` to ``images``, which must have one row per URL.

    The join key is skewed (one care label image may appear on a third of all products), so hot URLs are salted.
    """
    return salted_payload_join(
        explode_photos(products, keep), images, ["url"], spread_by=ITEM_KEY
    )


def filter_referenced_images(images: DataFrame, products: DataFrame) -> DataFrame:
    """Filter ``images``, which has one row per URL, to those referenced by at least one product."""
    return images.join(
        explode_photos(products).select("url").distinct(), "url", "left_semi"
    )
