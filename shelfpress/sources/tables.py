"""Batch and streaming readers for the input tables in a data directory."""

from __future__ import annotations

import re
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfpress.operators.targets import filter_by_site
from shelfpress.schemas import CAPTURE_LOG_SCHEMAS, INPUT_TABLE_SCHEMAS
from shelfpress.settings import ALL_SITES
from shelfpress.workspace import Location

# Broadcast the shops table to avoid skew: shuffling by site would put all of a large shop's rows in one task.
MAX_BROADCAST_SHOP_BYTES = 1 << 20

_SITE_KEYED_TABLES = frozenset(
    (
        "crawl_targets",
        "search_responses",
        "detail_responses",
        "product_index",
        "catalog_files",
        "stored_products",
    )
)


@dataclass(frozen=True)
class Tables:
    """``tables["shops"]`` reads ``<folder>/shops.parquet``, which may be a single file or a directory.

    ``as_of`` filters the capture logs to rows fetched before that timestamp. ``site`` filters the site-keyed
    tables to one shop; pages are not filtered by site, because a link may point to another shop.
    """

    spark: SparkSession
    folder: str
    site: str = ALL_SITES
    as_of: datetime | None = None

    def location(self, name: str) -> Location:
        return Location(self.spark, f"{self.folder}/{name}.parquet")

    def __getitem__(self, name: str) -> DataFrame:
        table = self.location(name)
        df = self.spark.read.schema(INPUT_TABLE_SCHEMAS[name]).parquet(table.path)
        if name == "shops" and table.n_bytes() <= MAX_BROADCAST_SHOP_BYTES:
            return F.broadcast(df)
        if self.as_of is not None and name in CAPTURE_LOG_SCHEMAS:
            df = df.filter(F.col("fetched_at") < F.lit(self.as_of))
        return filter_by_site(df, self.site) if name in _SITE_KEYED_TABLES else df

    def on_all_cores(self, name: str) -> DataFrame:
        """Read a table for a job that parses every row, repartitioning only if it has fewer partitions than cores."""
        return self._widened(self[name], name)

    def stream(
        self,
        name: str,
        max_files_per_trigger: int | None = None,
        on_all_cores: bool = False,
    ) -> DataFrame:
        """Read a table as a stream, processing each Parquet file once as it arrives."""
        reader = self.spark.readStream.schema(INPUT_TABLE_SCHEMAS[name])
        if max_files_per_trigger is not None:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        # A literal path must be a directory, whereas a glob pattern also matches a single-file table.
        escaped_dir = re.sub(r"([\\*?\[\]{}])", r"\\\1", str(self.folder))
        df = reader.parquet(f"{escaped_dir}/{{{name}.parquet}}")
        return self._widened(df, name) if on_all_cores else df

    def _widened(self, df: DataFrame, name: str) -> DataFrame:
        parallelism = self.spark.sparkContext.defaultParallelism
        return (
            df
            if self[name].rdd.getNumPartitions() >= parallelism
            else df.repartition(parallelism)
        )
