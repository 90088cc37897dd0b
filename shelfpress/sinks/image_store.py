"""The latest images, bucketed by URL for jobs that make repeated small lookups."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfpress.operators.captures import get_latest_images
from shelfpress.operators.images import explode_photos
from shelfpress.operators.lookup import prefilter_captures
from shelfpress.sources.tables import Tables
from shelfpress.workspace import Location

BUCKET_BYTES = 32 << 20
MAX_BUCKETS = 1 << 16
_SCHEMA = "url string, mime string, content binary"


@dataclass(frozen=True)
class ImageStore:
    """A Parquet table with one row per URL, partitioned by bucket. Only non-empty buckets (``filled``) exist."""

    location: Location
    n_buckets: int
    filled: frozenset[str]

    @classmethod
    def of(cls, tables: Tables, root: Location) -> ImageStore:
        """Get or create the store for ``captured_images`` under ``root``, rebuilding only if that table has changed.

        The ``_current`` pointer file identifies the active store; the others may be expired.
        """
        source = tables.location("captured_images")
        pointer_file = root / "_current"
        n_buckets = min(
            max(math.ceil((n_bytes := source.n_bytes()) / BUCKET_BYTES), 1), MAX_BUCKETS
        )
        fingerprint = f"{n_buckets} buckets of {source.uri}, which had {n_bytes} bytes at {source.modified_at()}"
        name, _, stored_fingerprint = (pointer_file.read_note() or "").partition("\n")
        if stored_fingerprint != fingerprint:
            images = get_latest_images(tables["captured_images"]).withColumn(
                "bucket", _bucket_id(n_buckets)
            )
            name = root.new_child("buckets").name
            images.hint("rebalance", "bucket").write.partitionBy("bucket").parquet(
                (root / name).path
            )
            pointer_file.write_note(f"{name}\n{fingerprint}")
        return cls(root / name, n_buckets, frozenset((root / name).children()))

    def images_for(self, products: DataFrame) -> DataFrame:
        """Return a superset of the latest images for the products' photos, scanning only the matching buckets."""
        buckets = (
            explode_photos(products, keep=[])
            .select(_bucket_id(self.n_buckets))
            .distinct()
            .collect()
        )
        bucket_dirs = sorted(
            self.filled.intersection(f"bucket={bucket}" for (bucket,) in buckets)
        )
        images = self.location.spark.read.schema(_SCHEMA).parquet(
            *((self.location / name).path for name in bucket_dirs)
        )
        return prefilter_captures(images, explode_photos(products, keep=[]), ["url"])


def _bucket_id(n_buckets: int) -> Column:
    return F.pmod(F.xxhash64("url"), F.lit(n_buckets))
