"""Table maintenance jobs: refreshing products, upserting delivered files and compacting captures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfpress.operators.captures import current_pages
from shelfpress.operators.changes import (
    compare_articles,
    get_latest_per_article,
    flag_selected_categories,
    merge_articles,
)
from shelfpress.operators.outcomes import encode_list_fields
from shelfpress.plans.category_files import load_records
from shelfpress.plans.collect import collect
from shelfpress.schemas import ARTICLE_KEY, INPUT_TABLE_SCHEMAS, PRODUCT_FIELDS
from shelfpress.session import run_concurrently
from shelfpress.settings import MarkupConfig
from shelfpress.sinks.category_table import CategoryTable
from shelfpress.sinks.keyed_table import KeyedTable
from shelfpress.sources.category_csv import select_valid_products
from shelfpress.sources.tables import Tables
from shelfpress.workspace import materialize, resolve_output_folder, write_table


def refresh_categories(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    markup: MarkupConfig = MarkupConfig(),
) -> DataFrame:
    """Rerun collection into the ``products`` table, which is initialised from the stored products.

    Readable categories are fully overwritten, even if they are now empty; the files of other categories are
    left untouched. Returns the table as read back, with each product's ``origin``: ``fresh`` or ``kept``.
    """
    tables = Tables(spark, data_dir)
    folder = resolve_output_folder(spark, output, "refresh_categories")
    table = CategoryTable(folder / "products", INPUT_TABLE_SCHEMAS["stored_products"])

    def initialize_table() -> None:
        if not (folder / "_started").exists():
            table.replace(tables["stored_products"])
            (folder / "_started").write_note(str(data_dir))

    collection, _ = run_concurrently(
        spark, lambda: collect(tables, markup=markup), initialize_table
    )
    table.replace(collection.products, collection.categories)
    products = flag_selected_categories(table.read(), collection.categories)
    origin = F.when(F.col("selected"), "fresh").otherwise("kept")
    return encode_list_fields(
        products.withColumn("origin", origin), [*PRODUCT_FIELDS, "origin"]
    )


def catalog_changes(
    spark: SparkSession, data_dir: str, markup: MarkupConfig = MarkupConfig()
) -> DataFrame:
    """Return the changes a refresh would make: added articles, removed articles and each changed field."""
    tables = Tables(spark, data_dir)
    collection = collect(tables, markup=markup)
    old_products = flag_selected_categories(
        tables["stored_products"], collection.categories
    ).filter("selected")
    return compare_articles(old_products, collection.products)


def upsert_article_master(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    csv_folder: str | None = None,
) -> DataFrame:
    """Upsert delivered category files into ``master``, which holds one record per shop and article.

    The table is initialised from the stored products. A delivered record replaces an existing one only if it is
    newer, so the merge is idempotent. Records that are unreadable or lack an article are quarantined in ``set_aside``.
    """
    tables = Tables(spark, data_dir)
    folder = resolve_output_folder(spark, output, "upsert_article_master")
    initial_records = get_latest_per_article(tables["stored_products"], "collected_at")
    master = KeyedTable(
        folder / "master", ARTICLE_KEY, initial_records.schema.toNullable().toDDL()
    )
    master.write(0, initial_records)

    records = load_records(tables, csv_folder=csv_folder)
    is_invalid = F.col("problem").isNotNull() | (
        F.col("item_pos").isNotNull() & F.col("article").isNull()
    )
    write_table(records.filter(is_invalid), folder / "set_aside")
    batch = get_latest_per_article(
        select_valid_products(records.filter(~is_invalid), "written_at"), "written_at"
    )

    merged = materialize(merge_articles(master.read(), batch))
    master.write(
        master.next_version(),
        merged.filter(F.col("action").isin("inserted", "updated")).drop("action"),
    )
    n_photos = F.size("photos").alias("n_photos")
    return merged.select(
        *ARTICLE_KEY,
        "action",
        "category",
        "title",
        "subtitle",
        "colours",
        n_photos,
        "seen_at",
    )


def compact_page_store(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write ``current_pages`` with one row per URL, and return each URL's capture, failure and version counts.

    The written table has the same schema as the capture log, so any job can use it as a drop-in replacement.
    """
    pages = Tables(spark, data_dir)["captured_pages"]
    compacted = write_table(
        current_pages(pages, pages.drop("url").columns).select(*pages.columns),
        resolve_output_folder(spark, output, "compact_page_store") / "current_pages",
    )
    digest = F.sha2("html", 256).alias("html_sha256")
    versions = pages.groupBy("url", digest).agg(F.count_distinct("page_id").alias("n"))
    counts = versions.groupBy("url").agg(
        F.sum("n").alias("n_captures"),
        F.sum(F.when(F.isnull("html_sha256"), F.col("n")).otherwise(0)).alias(
            "n_failed"
        ),
        F.count("html_sha256").alias("n_versions"),
    )
    return compacted.select("url", "page_id", "fetched_at", "status", digest).join(
        counts, "url", "right"
    )
