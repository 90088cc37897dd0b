"""Streaming job that publishes each category as soon as its CSV file arrives."""

from __future__ import annotations

from functools import cache

from pyspark.sql import DataFrame, SparkSession

from shelfpress.plans.publish import chunk_products, read_documents, write_documents
from shelfpress.schemas import CATEGORY_KEY, DOCUMENTS_SCHEMA
from shelfpress.settings import ChunkingConfig, Labels, TriggerConfig
from shelfpress.sinks.image_store import ImageStore
from shelfpress.sinks.keyed_table import GroupedTable
from shelfpress.sources.category_csv import (
    select_accepted_categories,
    select_parse_errors,
    select_valid_products,
    parse_records,
)
from shelfpress.sources.tables import Tables
from shelfpress.streaming.runner import run_stream
from shelfpress.workspace import materialize, resolve_output_folder, write_table


def stream_publish_catalog(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    trigger: TriggerConfig = TriggerConfig(),
    chunking: ChunkingConfig = ChunkingConfig(),
    labels: Labels = Labels(),
) -> DataFrame:
    """Write each incoming file's documents to ``html`` and to the ``documents`` table, and return that table.

    Each file holds a complete category, so batches are independent and committed ones are never reprocessed.
    Rejected files and records go to ``quarantine``. The current images are stored once in ``images``, and a batch
    reads only the buckets that contain its photos. Images captured later are picked up on the next restart.
    """
    tables = Tables(spark, data_dir)
    folder = resolve_output_folder(spark, output, "stream_publish_catalog")
    documents_table = GroupedTable(folder / "documents", CATEGORY_KEY, DOCUMENTS_SCHEMA)
    get_image_store = cache(lambda: ImageStore.of(tables, folder / "images"))

    def write_batch(files: DataFrame, batch_id: int) -> None:
        if documents_table.has(batch_id):
            return
        records = materialize(parse_records(files))
        write_table(
            select_parse_errors(records), folder / "quarantine" / f"batch={batch_id}"
        )
        manifest = write_documents(
            chunk_products(select_valid_products(records), chunking),
            tables,
            folder,
            labels,
            get_image_store(),
        )
        documents_table.replace(
            batch_id,
            read_documents(manifest, folder),
            select_accepted_categories(records),
        )

    run_stream(
        tables.stream("catalog_files", trigger.files_per_batch),
        folder,
        trigger,
        write_batch,
    )
    return documents_table.read()
