"""Tests for the initial write of a category-partitioned table.

The write avoids spawning a process per file and must produce a Spark-compatible partition layout.
"""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from shelfpress.sinks.category_table import CategoryTable
from shelfpress.workspace import Location

SCHEMA = "site string, category string, item_pos long, photos array<string>, seen_at timestamp"


def products(spark, keys, photo: str):
    keys_df = spark.createDataFrame(keys, "site string, category string, item_pos long")
    return keys_df.select(
        "*",
        F.lit([photo, None]).alias("photos"),
        F.timestamp_micros("item_pos").alias("seen_at"),
    )


def list_partition_files(table_dir: Path) -> set[Path]:
    return set(table_dir.glob("site=*/*/*"))


def test_initial_write_creates_one_file_per_category_in_spark_compatible_partitions(
    spark, tmp_path
):
    # Synthetic names covering every ASCII character except NUL.
    ascii_names = (
        "".join(map(chr, range(start, min(start + 16, 128))))
        for start in range(1, 128, 16)
    )
    keys = [
        (name, name, position)
        for name in ["", "007", "été", "..", *ascii_names]
        for position in range(2)
    ]
    table = CategoryTable(Location(spark, str(tmp_path / "products")), SCHEMA)
    table.replace(old_df := products(spark, keys, "old"))
    files = list_partition_files(tmp_path / "products")
    assert len(files) == len(keys) / 2 and sorted(table.read().collect()) == sorted(
        old_df.collect()
    )

    table.replace(new_df := products(spark, keys[::2], "new"))
    assert sorted(table.read().collect()) == sorted(new_df.collect())
    assert {file.parent for file in list_partition_files(tmp_path / "products")} == {
        file.parent for file in files
    }


def test_large_category_is_split_into_files_without_losing_rows_between_batches(
    spark, tmp_path
):
    products_df = products(
        spark, [("alpha", "coats", position) for position in range(25_000)], "photo"
    )
    table = CategoryTable(
        Location(spark, str(tmp_path / "products")), SCHEMA, positions_per_file=12_000
    )
    table.replace(products_df)
    assert (
        len(list_partition_files(tmp_path / "products")) == 3
        and sorted(table.read().collect()) == products_df.collect()
    )


def test_failed_initial_write_leaves_no_table(spark, tmp_path):
    products_df = products(
        spark, [("alpha", "coats", 0), ("a" * 300, "hats", 0)], "photo"
    )
    with pytest.raises(Exception, match="too long"):
        CategoryTable(Location(spark, str(tmp_path / "products")), SCHEMA).replace(
            products_df
        )
    assert not (tmp_path / "products").exists()
