"""Jobs that publish products and captured images as self-contained HTML catalogues.

Documents are written to ``html/<site>/<file_name>``. Each is written under a hidden name and then renamed, so an
interrupted run leaves no partial documents and can safely be rerun.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfpress.functions.images import data_uri, mime_type
from shelfpress.functions.names import document_name, first_path_segment, safe_file_name
from shelfpress.functions.text import empty_to_null, fill_missing
from shelfpress.operators import render as R
from shelfpress.operators.changes import (
    compare_documents,
    add_unchanged_categories,
    flag_selected_categories,
)
from shelfpress.operators.chunks import assign_chunks, split_into_chunks
from shelfpress.operators.extract import extract_fields, first_text
from shelfpress.operators.images import images_for, join_photo_images
from shelfpress.operators.ordering import number_rows
from shelfpress.operators.targets import filter_by_site
from shelfpress.plans.category_files import load_records
from shelfpress.plans.collect import collect, product_table, run_collection
from shelfpress.schemas import CATEGORY_KEY, DOCUMENT_KEY, DOCUMENTS_SCHEMA, ITEM_KEY
from shelfpress.session import run_concurrently
from shelfpress.settings import (
    ALL_SITES,
    ChunkingConfig,
    Labels,
    MarkupConfig,
    Selector,
)
from shelfpress.sinks.category_table import CategoryTable, partition_folder
from shelfpress.sinks.image_store import ImageStore
from shelfpress.sinks.named_files import (
    site_relative_path,
    concat_part_files,
    remove_own_files,
    write_files_lazily,
    write_files,
)
from shelfpress.sources.category_csv import select_parse_errors, select_valid_products
from shelfpress.sources.folders import with_file_text
from shelfpress.sources.tables import Tables
from shelfpress.workspace import (
    Location,
    materialize,
    resolve_output_folder,
    get_report_folder,
    scratch_folder,
    stage,
    write_table,
)


def chunk_products(
    products: DataFrame, chunking: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Select the card fields and assign chunks. This precedes the image join to keep images out of the ranking."""
    return materialize(
        assign_chunks(products.select(*ITEM_KEY, *R.CARD_FIELDS), chunking)
    )


def build_documents(
    chunked: DataFrame, tables: Tables, labels: Labels = Labels()
) -> DataFrame:
    """Return one row per document with its full ``html``, which is assembled lazily when the rows are read."""
    images = images_for(chunked, tables["captured_images"])
    return R.assemble_documents(
        R.render_document_fragments(chunked, images, tables["shops"], labels)
    )


def _document_path() -> Column:
    return site_relative_path(document_name(*DOCUMENT_KEY))


def _stream_fragments(
    fragments: DataFrame, file_key: Sequence[str], folder: Location, path: Column
) -> DataFrame:
    metadata_cols = fragments.drop("markup").columns
    return write_files_lazily(
        R.sort_for_writing(fragments, file_key),
        folder,
        path,
        F.col("markup"),
        metadata_cols,
    )


def write_documents(
    chunked: DataFrame,
    tables: Tables,
    folder: Location,
    labels: Labels = Labels(),
    store: ImageStore | None = None,
) -> DataFrame:
    """Write the documents of chunked products to ``html`` and return a manifest with each file's relative ``path``.

    Fragments are streamed to the file instead of being assembled in a row, so files can be of any size. A document
    with more than ``ROWS_PER_PART`` products is rendered in parallel as part files, which are then concatenated.
    Images are read once, from ``store`` if given and otherwise from the captures.
    """
    images = (
        store.images_for(chunked)
        if store
        else images_for(chunked, tables["captured_images"])
    )
    is_large = F.col("n_records") > R.ROWS_PER_PART
    html_folder = folder / "html"
    if has_large := not chunked.filter(is_large).isEmpty():
        images = stage(images)

    def render_fragments(condition: Column) -> DataFrame:
        return R.render_document_fragments(
            chunked.filter(condition), images, tables["shops"], labels
        )

    written = _stream_fragments(
        render_fragments(~is_large), DOCUMENT_KEY, html_folder, _document_path()
    )
    if has_large:
        parts_folder = scratch_folder(tables.spark, "parts")
        part_key = [*DOCUMENT_KEY, "part"]
        part_path = F.format_string("%s/%012d", F.sha2(_document_path(), 256), "part")
        parts = stage(
            _stream_fragments(
                render_fragments(is_large), part_key, parts_folder, part_path
            )
        )
        concat_part_files(
            parts.select(_document_path().alias("path"), F.col("path").alias("part")),
            parts_folder,
            html_folder,
        )
        written = written.union(parts)
    return materialize(
        R.summarize_documents(written).withColumn("path", _document_path())
    )


def read_documents(manifest: DataFrame, folder: Location) -> DataFrame:
    """Read the ``html`` of each document in a ``write_documents`` manifest from its file, without re-rendering."""
    return with_file_text(manifest, folder / "html", "html").drop("path")


def _publish(
    chunked: DataFrame,
    tables: Tables,
    folder: Location,
    labels: Labels,
    return_html: bool,
) -> DataFrame:
    """Write the document files, then the ``documents`` report that serves as this run's manifest."""
    manifest = write_documents(chunked, tables, folder, labels)
    report = write_table(manifest, get_report_folder(folder, tables.site) / "documents")
    return read_documents(report, folder) if return_html else report.drop("path")


def publish_catalog(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    site: str = ALL_SITES,
    csv_folder: str | None = None,
    chunking: ChunkingConfig = ChunkingConfig(),
    labels: Labels = Labels(),
    return_html: bool = True,
) -> DataFrame:
    """Publish the category CSV files of one shop or all shops, and return the documents.

    Unreadable files and records go to the ``quarantine`` report; missing images are skipped. Files can be of
    any size, but a returned row must stay under 2 GB; disable ``return_html`` to return only the manifest.
    """
    tables = Tables(spark, data_dir, site)
    folder = resolve_output_folder(spark, output, "publish_catalog")
    records = load_records(tables, csv_folder)
    chunked, _ = run_concurrently(
        spark,
        lambda: chunk_products(select_valid_products(records), chunking),
        lambda: write_table(
            select_parse_errors(records), get_report_folder(folder, site) / "quarantine"
        ),
    )
    return _publish(chunked, tables, folder, labels, return_html)


def publish_stored_products(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    site: str = ALL_SITES,
    chunking: ChunkingConfig = ChunkingConfig(max_rows=R.ROWS_PER_PART),
    labels: Labels = Labels(),
) -> DataFrame:
    """Publish the stored product table as is, and return the document manifest without the HTML.

    Stored categories are unbounded in size, so by default each document is capped at 1,000 products.
    """
    tables = Tables(spark, data_dir, site)
    folder = resolve_output_folder(spark, output, "publish_stored_products")
    return _publish(
        chunk_products(tables["stored_products"], chunking),
        tables,
        folder,
        labels,
        return_html=False,
    )


def collect_and_publish(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    site: str = ALL_SITES,
    chunking: ChunkingConfig = ChunkingConfig(),
    labels: Labels = Labels(),
    markup: MarkupConfig = MarkupConfig(),
    return_html: bool = True,
) -> DataFrame:
    """Run the full pipeline: collect into the product table, publish the collected products and return the documents.

    If a previous run into the same folder was interrupted while publishing, this run resumes and skips collection.
    """
    tables = Tables(spark, data_dir, site)
    folder = resolve_output_folder(spark, output, "collect_and_publish")
    progress_file = get_report_folder(folder, site) / "_progress"
    collected_status = f"collected {data_dir}"
    categories_folder = get_report_folder(folder, site) / "collected_categories"
    if progress_file.read_note() != collected_status:
        progress_file.write_note("collecting")
        write_table(
            run_collection(tables, folder, markup=markup).categories.select(
                *CATEGORY_KEY
            ),
            categories_folder,
        )
        progress_file.write_note(collected_status)
    products = filter_by_site(product_table(folder).read(), site)
    if not folder.fresh:
        products = flag_selected_categories(
            products, spark.read.parquet(categories_folder.path)
        ).filter("selected")
    documents = _publish(
        chunk_products(materialize(products), chunking),
        tables,
        folder,
        labels,
        return_html,
    )
    progress_file.write_note("published")
    return documents


def publish_capped_documents(
    spark: SparkSession, data_dir: str, output: str | None = None, max_rows: int = 20
) -> DataFrame:
    """Publish the stored products with at most ``max_rows`` per document, keeping every file small enough to open.

    Returns the ``documents`` table. Each category's files are stored under ``_html`` inside its partition, so
    overwriting the partition on a rerun leaves no stale files from categories that shrank or were removed.
    """
    tables = Tables(spark, data_dir)
    folder = resolve_output_folder(spark, output, "publish_capped_documents")
    table = CategoryTable(
        folder / "documents",
        DOCUMENTS_SCHEMA,
        position="chunk",
        positions_per_file=64,
        large_rows=True,
    )
    existing_categories = (
        None
        if folder.fresh
        else materialize(table.read().select(*CATEGORY_KEY).distinct())
    )
    chunked = chunk_products(
        tables["stored_products"], ChunkingConfig(max_rows=max_rows)
    )
    table.replace(build_documents(chunked, tables), existing_categories)
    documents = table.read(partition_folder().alias("folder"))
    path = F.concat("folder", F.lit("/_html/"), safe_file_name(F.col("file_name")))
    write_files(documents, table.location, path, F.col("html"))
    return documents.drop("folder")


def update_publication(
    old_chunked: DataFrame,
    new_chunked: DataFrame,
    tables: Tables,
    folder: Location,
    categories: DataFrame | None = None,
) -> DataFrame:
    """Incrementally update a folder from the documents of ``old_chunked`` to those of ``new_chunked``.

    If ``categories`` is given, ``new_chunked`` covers only those categories and all others are left unchanged.

    Returns the ``action`` taken on every document. Obsolete documents are listed in ``withdrawn``.
    Their files are deleted only if this run created the folder, never from a caller-supplied folder.
    """
    diff = compare_documents(old_chunked, new_chunked)
    if categories is not None:
        diff = add_unchanged_categories(materialize(diff), categories)
    changes = write_table(diff, folder / "changes")
    action = F.col("action")
    products_to_render = new_chunked.join(
        changes.filter(action.isin("created", "rewritten")), DOCUMENT_KEY, "left_semi"
    )
    write_documents(materialize(products_to_render), tables, folder)
    deleted_paths = changes.filter(action == "deleted").select(
        _document_path().alias("path")
    )
    withdrawn = write_table(deleted_paths, folder / "withdrawn")
    if folder.fresh:
        remove_own_files(withdrawn, folder / "html", F.col("path"))
    return changes


def republish_changed_documents(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    markup: MarkupConfig = MarkupConfig(),
) -> DataFrame:
    """Update the published stored products from a new collection, rewriting only the changed documents.

    The stored products are published first, unless the folder already contains them. See ``update_publication``.
    Categories are chunked independently, so those that the collection does not replace need no rechunking.
    """
    tables = Tables(spark, data_dir)
    folder = resolve_output_folder(spark, output, "republish_changed_documents")
    stored_products = tables["stored_products"]

    def prepare_baseline() -> DataFrame:
        chunked = chunk_products(stored_products)
        if not (folder / "_started").exists():
            write_documents(chunked, tables, folder)
            (folder / "_started").write_note(str(data_dir))
        return chunked

    def collect_and_chunk() -> tuple[DataFrame, DataFrame]:
        collection = collect(tables, markup=markup)
        return chunk_products(collection.products), collection.categories

    old_chunked, (new_chunked, categories) = run_concurrently(
        spark, prepare_baseline, collect_and_chunk
    )
    return update_publication(old_chunked, new_chunked, tables, folder, categories)


def balanced_chunks(
    spark: SparkSession, data_dir: str, chunking: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Build the catalogue index, mapping each stored product to its document and its position in that document."""
    products = Tables(spark, data_dir)["stored_products"].select(*ITEM_KEY, "article")
    return assign_chunks(products, chunking).withColumn(
        "file_name", document_name(*DOCUMENT_KEY)
    )


def attach_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each stored photo that has a captured image as a data URI. ``image_pos`` renumbers them without gaps."""
    tables = Tables(spark, data_dir)
    products = tables["stored_products"]
    photos = join_photo_images(
        products, images_for(products, tables["captured_images"])
    )
    image_pos = (
        F.row_number().over(Window.partitionBy(*ITEM_KEY).orderBy("photo_pos")) - 1
    )
    # Encode after the window so that the shuffle moves the smaller raw bytes.
    uri = data_uri(mime_type(F.col("mime")), F.col("content")).alias("data_uri")
    return photos.withColumn("image_pos", image_pos).select(
        *ITEM_KEY, "photo_pos", "image_pos", "url", uri
    )


def render_product_cards(
    spark: SparkSession, data_dir: str, labels: Labels = Labels()
) -> DataFrame:
    """Render one HTML card per stored product, using the layout for its shop kind and escaping all scraped text."""
    tables = Tables(spark, data_dir)
    products = tables["stored_products"]
    return R.render_cards(
        products,
        images_for(products, tables["captured_images"]),
        tables["shops"],
        labels,
    )


def outline_web_pages(
    spark: SparkSession, data_dir: str, chunking: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Preview the documents an arbitrary crawl would produce, using each URL's first path segment as its category.

    Only the first page of each document is parsed, to extract its first heading.
    """
    pages = Tables(spark, data_dir)["pages"]
    category = fill_missing(empty_to_null(first_path_segment(F.col("url"))))
    numbered = number_rows(
        pages.select(category.alias("category"), "page_id"), ["category"], ["page_id"]
    )
    first_pages = stage(
        split_into_chunks(numbered, chunking).filter(F.col("chunk_pos") == 0)
    )
    with_titles = extract_fields(
        pages.drop("url").join(first_pages, "page_id"), title=first_text(Selector("h1"))
    )
    return with_titles.select(
        "category",
        "chunk",
        "n_records",
        F.col("page_id").alias("first_page_id"),
        fill_missing(F.col("title")).alias("first_title"),
    )
