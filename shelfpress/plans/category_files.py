"""Export, import and audit the category CSV files passed from collection to publishing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfpress.functions.text import encode_photos, join_with_br
from shelfpress.operators.lookup import salted_join
from shelfpress.operators.ordering import number_rows
from shelfpress.operators.targets import filter_by_site
from shelfpress.plans.discover import read_targets
from shelfpress.schemas import CATEGORY_KEY
from shelfpress.settings import ALL_SITES
from shelfpress.sinks.category_csv import (
    csv_headers,
    csv_name,
    csv_path,
    to_csv_records,
    write_category_csv,
    write_named_csv,
)
from shelfpress.sinks.category_table import CategoryTable
from shelfpress.sources import category_csv as C
from shelfpress.sources.csv_parts import merge_part_records, read_in_parts
from shelfpress.sources.folders import is_export, list_site_folders, read_exported_csv
from shelfpress.sources.tables import Tables
from shelfpress.workspace import (
    Location,
    materialize,
    resolve_output_folder,
    get_report_folder,
    write_table,
)


def _read_site_folder_records(root: Location, site: str) -> DataFrame:
    """Read the CSV files under ``root``, regardless of size. Files that cannot be read are reported with a ``problem``."""
    files = list_site_folders(root, site)
    part_records = materialize(
        C.parse_records(
            read_in_parts(files.filter(F.isnull("problem")).drop("problem"), root)
        )
    )
    invalid_files = files.filter(
        F.isnotnull("problem") & F.col("file_name").endswith(C.CSV_EXTENSION)
    )
    return merge_part_records(part_records).unionByName(
        invalid_files, allowMissingColumns=True
    )


def load_records(tables: Tables, csv_folder: str | None = None) -> DataFrame:
    """Load and parse the records of the category files (see ``sources.category_csv``).

    Reads from ``csv_folder`` if given, otherwise from the ``catalog_files`` table. The folder may contain
    ``<site>/<category>.csv`` files or be the output of an export or collection job.
    """
    if csv_folder is None:
        return materialize(C.parse_records(tables.on_all_cores("catalog_files")))
    if not is_export(tables.spark, csv_folder):
        return _read_site_folder_records(
            Location(tables.spark, str(csv_folder)), tables.site
        )

    # An exported category may span several part files, so renumber its records consecutively across them.
    part_records = materialize(
        C.parse_records(
            filter_by_site(read_exported_csv(tables.spark, csv_folder), tables.site)
        )
    )
    file_rows = part_records.filter(F.col("item_pos").isNull()).dropDuplicates(
        [*CATEGORY_KEY, "raw"]
    )
    numbered_records = number_rows(
        part_records.filter(F.col("item_pos").isNotNull()),
        CATEGORY_KEY,
        ["part", "item_pos"],
    )
    return file_rows.unionByName(
        numbered_records.withColumn("item_pos", F.col("rank")).select(
            *part_records.columns
        )
    )


def export_category_csv(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    one_file_each: bool = False,
) -> DataFrame:
    """Write the stored products to the ``csv`` folder by site and category, and return each record with its header.

    Each category is written as a folder of part files, or as a single ``<site>/<category>.csv`` with ``one_file_each``.
    """
    tables = Tables(spark, data_dir)
    folder = resolve_output_folder(spark, output, "export_category_csv") / "csv"
    records = to_csv_records(tables["stored_products"], tables["shops"])
    if one_file_each:
        write_named_csv(records, folder)
    else:
        write_category_csv(tables["stored_products"], tables["shops"], folder)
    return records


def deliver(tables: Tables, folder: Location) -> DataFrame:
    """Write the CSV files and manifest for ``deliver_catalog_folder``, and return the manifest."""
    headers = csv_headers(read_targets(tables), tables["shops"])
    records = to_csv_records(tables["stored_products"], tables["shops"]).unionByName(
        headers, allowMissingColumns=True
    )
    written_files = write_named_csv(records, folder / "delivery", line_end="\r\n")
    counts = records.groupBy(*CATEGORY_KEY).agg(F.count("item_pos").alias("n_records"))
    files = counts.select(
        *CATEGORY_KEY,
        csv_name().alias("file_name"),
        csv_path().alias("path"),
        "n_records",
    )
    manifest = files.join(written_files, "path").select(
        *files.columns, "n_bytes", "sha256"
    )
    return write_table(manifest, get_report_folder(folder, tables.site) / "manifest")


def deliver_catalog_folder(
    spark: SparkSession, data_dir: str, output: str | None = None, site: str = ALL_SITES
) -> DataFrame:
    """Write the stored products to ``delivery/<site>/<category>.csv`` with CRLF line endings.

    A target with no products gets a header-only file, so consumers can distinguish "empty" from "missing".
    A rerun fully overwrites each file it writes and leaves other files untouched. Returns the ``manifest`` report with
    each file's ``path``, record count, size and SHA-256. Publishing uses it to map substituted names to the originals.
    """
    return deliver(
        Tables(spark, data_dir, site),
        resolve_output_folder(spark, output, "deliver_catalog_folder"),
    )


def import_catalog_files(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    site: str = ALL_SITES,
    csv_folder: str | None = None,
) -> DataFrame:
    """Load category files of either layout into the ``products`` table, quarantining input that cannot be parsed.

    Returns the products with their list fields formatted as they appear in a catalogue.
    """
    folder = resolve_output_folder(spark, output, "import_catalog_files")
    records = load_records(Tables(spark, data_dir, site), csv_folder)
    write_table(
        C.select_parse_errors(records), get_report_folder(folder, site) / "quarantine"
    )
    products = C.select_valid_products(records)
    CategoryTable(folder / "products").replace(
        products, C.select_accepted_categories(records)
    )
    formatted_lists = {
        name: join_with_br(F.col(name)) for name in ("more_details", "materials")
    }
    return products.withColumns(
        {**formatted_lists, "photos": encode_photos(F.col("photos"))}
    )


def audit_catalog_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each category file's state and its valid and malformed record counts, with per-site totals.

    Records are counted within each file's row, so only one small row per file is shuffled.
    """
    content = F.col("content")
    field_counts = F.transform(
        C.split_records(content), lambda record: F.size(C.split_fields(record))
    )
    files = C.with_header(Tables(spark, data_dir)["catalog_files"]).withColumn(
        "widths", F.when(F.isnull("refusal"), field_counts)
    )
    n_malformed = F.array_size(F.array_remove("widths", F.array_size("header")))
    file_stats = materialize(
        files.select(
            "site",
            "file_name",
            F.coalesce(
                "refusal", F.when(content.endswith("\n"), "ok").otherwise("cut_off")
            ).alias("state"),
            F.coalesce(F.array_size("widths") - n_malformed - 1, F.lit(0))
            .cast("long")
            .alias("n_rows"),
            F.coalesce(n_malformed, F.lit(0)).cast("long").alias("n_bad_records"),
        )
    )
    site_totals = file_stats.groupBy("site").agg(
        F.count("*").alias("site_files"), F.sum("n_rows").alias("site_rows")
    )
    return salted_join(file_stats, site_totals, ["site"], spread_by=["file_name"])
