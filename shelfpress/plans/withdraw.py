"""Remove a shop from all captured and collected data to comply with a takedown request.

Most tables have a ``site`` column. Images and translations do not, because many shops can share one care label
image or a text such as "100% wool". Those rows are removed only if the withdrawn shop is the only one to use them.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfpress.functions.text import MISSING
from shelfpress.operators.lookup import salted_join, prefilter_captures
from shelfpress.operators.product_pages import parse_product_pages
from shelfpress.operators.translations import TRANSLATED_FIELDS, translatable_texts
from shelfpress.session import run_concurrently
from shelfpress.settings import MarkupConfig
from shelfpress.sources.category_csv import select_valid_products, parse_records
from shelfpress.sources.tables import Tables
from shelfpress.workspace import (
    Location,
    resolve_output_folder,
    get_report_folder,
    stage,
    write_table,
)

OWNED_TABLES = (
    "crawl_targets",
    "captured_pages",
    "search_responses",
    "detail_responses",
    "product_index",
    "catalog_files",
    "stored_products",
)
# Tables shared between shops, mapped to the lookup column that shops use to reference their rows.
SHARED_TABLES = {"captured_images": "url", "translation_pages": "source_text"}
# A shop from the sample data.
EXAMPLE_SITE = "qorvath"


class RowCountMismatchError(RuntimeError):
    """Raised when a table's written and removed row counts do not add up to its input row count."""


def _find_shared_references(
    tables: Tables, site_filter: Column, markup: MarkupConfig
) -> DataFrame:
    """Return every shared-table reference from sites matching ``site_filter``, including those on superseded pages."""

    def explode_references(df: DataFrame, **values_by_table: Column) -> DataFrame:
        table_map = F.create_map(
            *(
                col
                for name, values in values_by_table.items()
                for col in (F.lit(name), values)
            )
        )
        value_lists = df.select(
            "site", F.explode(table_map).alias("table_name", "values")
        )
        return value_lists.select(
            "site", "table_name", F.explode("values").alias("value")
        )

    captures = (
        tables.on_all_cores("captured_pages")
        .filter(site_filter & F.isnotnull("html"))
        .select("site", "html")
    )
    pages = parse_product_pages(captures, [*TRANSLATED_FIELDS, "pictures"], markup)
    csv_products = select_valid_products(
        parse_records(tables.on_all_cores("catalog_files").filter(site_filter))
    )
    products = (
        tables["stored_products"]
        .filter(site_filter)
        .select("site", "photos")
        .union(csv_products.select("site", "photos"))
    )
    texts = F.array_remove(translatable_texts(), MISSING)
    page_refs = explode_references(
        pages, captured_images=F.col("pictures"), translation_pages=texts
    )
    return page_refs.union(
        explode_references(products, captured_images=F.col("photos"))
    )


def find_shared_values(
    tables: Tables, site: str, markup: MarkupConfig = MarkupConfig()
) -> DataFrame:
    """Return each URL or text that ``site`` uses (``table_name``, ``value``) and the ``n_other_sites`` sharing it.

    Nearly all references from other shops are filtered out during the scan, limiting the shuffle to this shop's values.
    """
    key_cols = ["table_name", "value"]
    is_target_site = F.col("site") == site
    site_refs = stage(
        _find_shared_references(tables, is_target_site, markup).distinct()
    )
    refs_by_value = site_refs.union(
        prefilter_captures(
            _find_shared_references(tables, ~is_target_site, markup),
            site_refs,
            key_cols,
        ).distinct()
    ).groupBy(*key_cols)
    ref_counts = refs_by_value.agg(
        F.bool_or(is_target_site).alias("used"),
        F.count_if(~is_target_site).alias("n_other_sites"),
    )
    return ref_counts.filter("used").drop("used")


def find_affected_rows(
    tables: Tables, site: str, markup: MarkupConfig = MarkupConfig()
) -> DataFrame:
    """Return the ``table_name``, ``row_key``, ``n_copies`` and ``action`` of each row that ``site`` owns or uses."""
    shared_values = stage(find_shared_values(tables, site, markup))

    def find_rows_in_table(name: str) -> DataFrame:
        df = tables[name].withColumnRenamed(tables[name].columns[0], "row_key")
        if name in SHARED_TABLES:
            used_values = shared_values.filter(F.col("table_name") == name)
            candidates = prefilter_captures(
                df.select("row_key", F.col(SHARED_TABLES[name]).alias("value")),
                used_values,
                ["value"],
            )
            df = salted_join(
                candidates, used_values, ["value"], spread_by=["row_key"], how="inner"
            )
        else:
            df = df.filter(F.col("site") == site).withColumn("n_other_sites", F.lit(0))
        return df.select(F.lit(name).alias("table_name"), "row_key", "n_other_sites")

    affected = reduce(
        DataFrame.union, map(find_rows_in_table, [*OWNED_TABLES, *SHARED_TABLES])
    )
    action = (
        F.when(F.col("n_other_sites") == 0, "removed").otherwise("kept").alias("action")
    )
    return affected.groupBy(*affected.columns, action).agg(
        F.count("*").alias("n_copies")
    )


def _copy_table_without_site(
    site: str, removed: DataFrame, source: Tables, target: Tables, name: str
) -> tuple:
    """Copy a table without its ``removed`` rows, preserving any extra columns. Return its name and row counts.

    For shared tables, only the candidates for removal are shuffled in the anti join.
    """
    df = source.spark.read.parquet(source.location(name).path)
    key_cols = df.columns[:1]
    removed = removed.filter(F.col("table_name") == name)
    removed_keys = removed.select("row_key").toDF(*key_cols)
    if name in SHARED_TABLES:
        retained = prefilter_captures(df, removed_keys, key_cols, "left_anti").union(
            prefilter_captures(df, removed_keys, key_cols).join(
                removed_keys, key_cols, "left_anti"
            )
        )
    else:
        retained = df.filter(~F.col("site").eqNullSafe(site))
    n_written = write_table(retained, target.location(name)).count()
    n_read = df.count()
    n_removed = removed.agg(F.sum("n_copies")).first()[0] or 0
    if n_written + n_removed != n_read:
        raise RowCountMismatchError(
            f"Of {n_read} rows of {name}, {n_written} were written and {n_removed} left out."
        )
    return name, n_read, n_written, n_removed


def withdraw_shop(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    site: str = EXAMPLE_SITE,
    markup: MarkupConfig = MarkupConfig(),
) -> DataFrame:
    """Copy the captures, files and products to ``tables``, excluding the shop ``site``. The input is not modified.

    Returns the ``withdrawal`` report: every row that the shop owned or used, deduplicated, with the number of other
    shops that use it and whether it was ``removed`` or ``kept``. The report is written last, after the row counts of
    every table have been reconciled; ``ledger`` records those counts. An unknown site removes nothing.
    """
    source = Tables(spark, data_dir)
    folder = resolve_output_folder(spark, output, "withdraw_shop")
    target = Tables(spark, (folder / "tables").path)
    report_folder = get_report_folder(folder, site)
    if Location(spark, str(data_dir)).uri == (folder / "tables").uri:
        raise ValueError(
            f"The new tables would replace the input in {data_dir}. Choose another output folder."
        )
    affected = stage(find_affected_rows(source, site, markup))
    removed = affected.filter(F.col("action") == "removed")
    copy_steps = (
        partial(_copy_table_without_site, site, removed, source, target, name)
        for name in [*OWNED_TABLES, *SHARED_TABLES]
    )
    row_counts = spark.createDataFrame(
        run_concurrently(spark, *copy_steps),
        ["table_name", "n_read", "n_written", "n_left_out"],
    )
    write_table(row_counts.coalesce(1), report_folder / "ledger")
    return write_table(affected.drop("n_copies"), report_folder / "withdrawal")
