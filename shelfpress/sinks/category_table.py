"""Parquet tables partitioned by site and category, where each run overwrites whole categories."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from shelfpress.functions.names import ENCODED_NAMES_DIR, fallback_file_name
from shelfpress.schemas import CATEGORY_KEY, PRODUCTS_SCHEMA
from shelfpress.session import get_shuffle_partitions
from shelfpress.sinks.small_partitions import (
    NULL_PARTITION_NAME,
    create_partitioned_table,
)
from shelfpress.workspace import LARGE_ROW_WRITE_OPTIONS, Location, delete_on_exit

_FULL_CATEGORY_COLUMN = "full_category"
_UNFINISHED_MARKER = "unfinished"
# File systems limit names to 255 bytes, and Spark escapes a punctuation character as three bytes.
_MAX_FOLDER_BYTES = 240
# Rely on Parquet page checksums. Hadoop's checksum files would double the file count on a local disk.
_PAGE_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
    "parquet.page.verify-checksum.enabled": "true",
}


def _uses_encoded_names(table: Location) -> bool:
    """Return whether partition directory names are URL-encoded. A marker persists the choice for later runs."""
    marker = table / ENCODED_NAMES_DIR
    if not marker.exists() and not table.takes_any_name():
        if any(name.startswith("site=") for name in table.children()):
            raise OSError(
                f"{table.path} was written under a UTF-8 locale. Start Spark with LANG=C.UTF-8."
            )
        marker.write_note("Category folders have URL-encoded names.")
    return marker.exists()


def category_partition_value(table: Location) -> Column:
    """Return the category's partition value: its name, or a fallback if it cannot round-trip as a directory name."""
    category = (
        F.url_encode("category") if _uses_encoded_names(table) else F.col("category")
    )
    n_bytes = F.octet_length(category) + 2 * F.regexp_count(
        category, F.lit(r"\p{Punct}")
    )
    is_valid_name = n_bytes.between(1, _MAX_FOLDER_BYTES) & ~category.rlike(
        rf"\p{{Cntrl}}|^{NULL_PARTITION_NAME}$"
    )
    return F.when(is_valid_name, category).otherwise(fallback_file_name(category))


def partition_folder() -> Column:
    """Return each row's partition directory relative to the table root, for use with ``CategoryTable.read``."""
    encoded = F.regexp_extract("_metadata.file_path", "([^/]+/[^/]+)/[^/]+$", 1)
    return F.url_decode(F.replace(encoded, F.lit("+"), F.lit("%2B")))


def find_empty_categories(categories: DataFrame, df: DataFrame) -> DataFrame:
    return categories.select(*CATEGORY_KEY).join(
        df.select(*CATEGORY_KEY).distinct(), CATEGORY_KEY, "left_anti"
    )


def replacing_folders(
    df: DataFrame, partition_cols: Sequence[str] = CATEGORY_KEY
) -> DataFrameWriter:
    """Return a dynamic partition overwrite writer, which replaces only the partitions in ``df`` on commit."""
    return (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
    )


@dataclass(frozen=True)
class CategoryTable:
    """A table whose rows belong to a category and are ordered within it by ``position``.

    Each category is split into one task and file per ``positions_per_file`` positions. Tables with few rows per
    category can disable ``folder_per_category`` and are then overwritten by site. The new data for those sites
    is first staged next to the table, so the next call can resume an overwrite interrupted by a crash.
    Set ``large_rows`` for rows such as whole documents, so that they never pass through Python.
    """

    location: Location
    schema: str = PRODUCTS_SCHEMA
    position: str = "item_pos"
    positions_per_file: int = 250_000
    folder_per_category: bool = True
    large_rows: bool = False

    def replace(self, df: DataFrame, categories: DataFrame | None = None) -> None:
        """Overwrite ``categories`` with ``df``. Defaults to the categories present in ``df``.

        Spark only overwrites partitions that receive rows, so an emptied category gets a placeholder row with a
        null position, which ``read`` filters out. The call is idempotent and safe to retry after a failure.
        """
        self._finish_swap()
        is_new = not self.location.exists()
        if not is_new and categories is not None:
            df = df.unionByName(
                find_empty_categories(categories, df), allowMissingColumns=True
            )
        if is_new or self.folder_per_category:
            self._write(df, is_new)
        else:
            staging_dir = self._swaps().new_child("sites")
            df.unionByName(self._other_categories(df)).write.parquet(staging_dir.path)
            (self._swaps() / _UNFINISHED_MARKER).write_note(staging_dir.name)
            self._finish_swap()
            delete_on_exit(staging_dir)

    def _swaps(self) -> Location:
        return Location(self.location.spark, f"{self.location.path}.swaps")

    def _finish_swap(self) -> None:
        if not self.folder_per_category and (
            name := (self._swaps() / _UNFINISHED_MARKER).read_note()
        ):
            self._write(
                self.location.spark.read.schema(self.schema).parquet(
                    (self._swaps() / name).path
                ),
                is_new=False,
            )
            (self._swaps() / _UNFINISHED_MARKER).write_note("")

    def _write(self, df: DataFrame, is_new: bool) -> None:
        category = F.col("category")
        partition_value = category_partition_value(self.location)
        df = df.withColumns(
            {
                "category": partition_value,
                _FULL_CATEGORY_COLUMN: F.when(partition_value != category, category),
            }
        )
        n_tasks = get_shuffle_partitions(df.sparkSession)
        if self.folder_per_category:
            file_index = F.floor(F.col(self.position) / self.positions_per_file)
            partition_cols = CATEGORY_KEY
            repartitioned = df.repartition(n_tasks, *CATEGORY_KEY, file_index)
            if (
                is_new
                and not self.large_rows
                and self.location.is_local()
                and self.location.takes_any_name()
            ):
                return create_partitioned_table(
                    repartitioned, self.location, partition_cols, file_index
                )
        else:
            partition_cols = ["site"]
            repartitioned = df.repartitionByRange(n_tasks, *CATEGORY_KEY, self.position)
        writer = (
            repartitioned.write.mode("append").partitionBy(*partition_cols)
            if is_new
            else replacing_folders(repartitioned, partition_cols)
        )
        writer.options(**LARGE_ROW_WRITE_OPTIONS, **_PAGE_CHECKSUM_OPTIONS).parquet(
            self.location.path
        )

    def _other_categories(self, df: DataFrame) -> DataFrame:
        """Return the existing rows for the sites in ``df``, excluding the categories being overwritten."""
        replaced_keys = df.select(*CATEGORY_KEY).distinct()
        existing = self.read().join(
            replaced_keys.select("site").distinct(), "site", "left_semi"
        )
        return existing.join(replaced_keys, CATEGORY_KEY, "left_anti")

    def read(self, *extra_cols: Column) -> DataFrame:
        """Read the table, adding any ``extra_cols`` derived from Spark's file metadata."""
        if not self.location.exists():
            return self.location.spark.createDataFrame([], self.schema).limit(0)
        reader = self.location.spark.read.schema(
            f"{self.schema}, {_FULL_CATEGORY_COLUMN} string"
        ).options(**_PAGE_CHECKSUM_OPTIONS)
        df = reader.parquet(self.location.path).filter(F.col(self.position).isNotNull())
        return df.select(
            F.coalesce("site", F.lit("")).alias("site"),
            F.coalesce(_FULL_CATEGORY_COLUMN, "category").alias("category"),
            *df.drop(*CATEGORY_KEY, _FULL_CATEGORY_COLUMN).columns,
            *extra_cols,
        )
