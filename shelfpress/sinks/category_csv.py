"""Write products as semicolon-delimited CSV files, partitioned by site and category."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfpress.functions.names import FALLBACK_NAMES_PATH
from shelfpress.functions.text import serialize_field
from shelfpress.operators.targets import layout, with_shop_kind
from shelfpress.schemas import CATEGORY_KEY, ITEM_KEY, LAYOUTS
from shelfpress.session import get_shuffle_partitions, run_concurrently
from shelfpress.sinks.category_table import (
    find_empty_categories,
    category_partition_value,
    replacing_folders,
)
from shelfpress.sinks.named_files import (
    site_relative_path,
    concat_part_files,
    write_files_lazily,
)
from shelfpress.workspace import Location, scratch_folder

# A file is read back as one row, so its size must be bounded.
RECORDS_PER_FILE = 10_000

# Escape quotes by doubling, preserve whitespace, and quote only fields containing a delimiter, quote or line break.
# The comment character also triggers quoting, so set it to the delimiter, which is quoted anyway.
CSV_OPTIONS = {
    "sep": ";",
    "escape": '"',
    "comment": ";",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def _header() -> Column:
    return F.when(layout() == "json", ";".join(LAYOUTS["json"])).otherwise(
        ";".join(LAYOUTS["html"])
    )


def _fields(kind: str) -> list[Column]:
    return [serialize_field(name).alias(name) for name in LAYOUTS[kind]]


def to_csv_records(products: DataFrame, shops: DataFrame) -> DataFrame:
    """Serialize each product to a CSV ``header`` and ``record``, using the same encoder as the file writer."""
    records_by_kind = {
        kind: F.to_csv(F.struct(*_fields(kind)), CSV_OPTIONS) for kind in LAYOUTS
    }
    record = F.when(layout() == "json", records_by_kind["json"]).otherwise(
        records_by_kind["html"]
    )
    return with_shop_kind(products, shops).select(
        *ITEM_KEY, _header().alias("header"), record.alias("record")
    )


def csv_headers(categories: DataFrame, shops: DataFrame) -> DataFrame:
    """Return the CSV ``header`` for each category."""
    return with_shop_kind(categories.select(*CATEGORY_KEY), shops).select(
        *CATEGORY_KEY, _header().alias("header")
    )


def csv_name() -> Column:
    return F.concat("category", F.lit(".csv"))


def csv_path() -> Column:
    """Return the relative path that ``write_named_csv`` uses for a category."""
    return site_relative_path(csv_name())


def write_category_csv(
    products: DataFrame,
    shops: DataFrame,
    folder: Location,
    categories: DataFrame | None = None,
    kinds: Sequence[str] = tuple(LAYOUTS),
) -> None:
    """Overwrite the partition of each category in ``products``, and write header-only files for other ``categories``.

    A category is split by position into files of at most ``RECORDS_PER_FILE`` records. Each file starts with the
    header, and file numbering follows listing order. ``kinds`` lists the kinds of shop that may occur. Category names
    that are invalid as folder names are first recorded with their fallback names, so they can be restored on read.
    """
    partition_cols = {"category": category_partition_value(folder)}
    folder_names = (products if categories is None else categories).select(
        partition_cols["category"].alias("folder"), "category"
    )
    fallback_names = folder_names.filter(
        ~F.col("folder").isin(F.col("category"), F.url_encode("category"))
    ).distinct()
    if not fallback_names.isEmpty():
        fallback_names.write.mode("append").parquet((folder / FALLBACK_NAMES_PATH).path)

    def write_layout(kind: str) -> None:
        layout_products = (
            with_shop_kind(products, shops)
            .filter(layout() == kind)
            .withColumns(partition_cols)
        )
        ordered = layout_products.repartitionByRange(
            get_shuffle_partitions(folder.spark), *ITEM_KEY
        ).sortWithinPartitions(*ITEM_KEY)
        writer = replacing_folders(ordered.select(*CATEGORY_KEY, *_fields(kind)))
        writer.options(**CSV_OPTIONS, maxRecordsPerFile=RECORDS_PER_FILE).csv(
            folder.path, header=True
        )

    def write_empty_categories() -> None:
        if categories is not None:
            empty_categories = with_shop_kind(
                find_empty_categories(categories, products), shops
            ).withColumns(partition_cols)
            replacing_folders(empty_categories.select(*CATEGORY_KEY, _header())).csv(
                folder.path
            )

    run_concurrently(
        folder.spark,
        *(partial(write_layout, kind) for kind in kinds),
        write_empty_categories,
    )


def write_named_csv(
    records: DataFrame, folder: Location, line_end: str = "\n"
) -> DataFrame:
    """Write the output of ``to_csv_records`` to one ``<site>/<category>.csv`` file per category.

    Part files are written in parallel, then concatenated. A row with a null ``item_pos`` adds no record, but ensures
    that its category has a file. Returns each file's ``path``, ``n_bytes`` and ``sha256``.
    """
    path = csv_path().alias("file")
    staging_folder = scratch_folder(folder.spark, "csv")
    lines = records.filter(F.isnotnull("item_pos")).select(
        path, "item_pos", F.col("record").alias("line")
    )
    lines = lines.unionByName(
        records.select(path, F.col("header").alias("line")).distinct(),
        allowMissingColumns=True,
    )
    # The header is part 0. Positions may be negative, so offset the other part numbers to sort after it.
    part_number = F.coalesce(
        F.floor(F.col("item_pos") / RECORDS_PER_FILE) + (1 << 62), F.lit(0)
    )
    part_lines = lines.withColumn(
        "part", F.format_string("%s-%019d", F.sha2("file", 256), part_number)
    )
    ordered = part_lines.repartition("part").sortWithinPartitions("part", "item_pos")
    part_files = write_files_lazily(
        ordered,
        staging_folder,
        F.col("part"),
        F.concat("line", F.lit(line_end)),
        keep=["file"],
    )
    return concat_part_files(part_files.toDF("part", "path"), staging_folder, folder)
