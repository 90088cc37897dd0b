"""Shared helpers for running streams. Each stream resumes from the ``checkpoint`` in its output folder.

Captures can arrive arbitrarily late and none may be dropped, so no stream here sets a watermark. State is
therefore never evicted, and is stored in RocksDB rather than on the heap.
"""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession

from shelfpress.settings import TriggerConfig
from shelfpress.sinks.keyed_table import KeyedTable
from shelfpress.workspace import Location

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_STREAM_START_LOCK = threading.Lock()


def deduplicate_stream(captures: DataFrame, id_column: str) -> DataFrame:
    """Deduplicate a stream by ``id_column``, including across micro-batches.

    Streaming deduplication shuffles every duplicate to the one task that holds the state for its ID, so
    duplicates within each Arrow batch are dropped before the shuffle.
    """

    def deduplicate_arrow_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(batch.column(id_column), return_index=True)
            yield batch.take(first_indices)

    return captures.mapInArrow(
        deduplicate_arrow_batches, captures.schema
    ).dropDuplicates([id_column])


@contextmanager
def _default_to_rocksdb(spark: SparkSession) -> Iterator[None]:
    """Set the state store to RocksDB, unless one is configured, only while a query starts and copies the config."""
    with _STREAM_START_LOCK:
        configured_provider = spark.conf.get(_STATE_STORE_PROVIDER_KEY, None)
        spark.conf.set(
            _STATE_STORE_PROVIDER_KEY, configured_provider or _ROCKSDB_PROVIDER
        )
        try:
            yield
        finally:
            if configured_provider is None:
                spark.conf.unset(_STATE_STORE_PROVIDER_KEY)


def run_stream(
    updates: DataFrame,
    folder: Location,
    trigger: TriggerConfig,
    write_batch: Callable[[DataFrame, int], None],
) -> None:
    """Pass each micro-batch of new or changed rows to ``write_batch``, which must be idempotent.

    After a restart, Spark replays an interrupted batch with the same rows and the same batch ID.
    """
    writer = updates.writeStream.outputMode("update").option(
        "checkpointLocation", (folder / "checkpoint").path
    )
    trigger_options = (
        {"processingTime": trigger.interval}
        if trigger.interval
        else {"availableNow": True}
    )
    with _default_to_rocksdb(updates.sparkSession):
        query = writer.foreachBatch(write_batch).trigger(**trigger_options).start()
    query.awaitTermination()


def maintain_table(
    updates: DataFrame,
    folder: Location,
    trigger: TriggerConfig,
    table_name: str,
    keys: Sequence[str],
    deleted: Column | bool = False,
) -> DataFrame:
    """Sync ``table_name`` with a streaming aggregate by merging only the changed rows, and return the table."""
    table = KeyedTable(folder / table_name, keys, updates.schema.toNullable().toDDL())

    def write_batch(changes: DataFrame, batch_id: int) -> None:
        if table.has(batch_id):
            # The write was committed before a restart, but the batch must still be consumed to update the state store.
            changes.write.format("noop").mode("append").save()
        table.write(batch_id, changes, deleted)

    run_stream(updates, folder, trigger, write_batch)
    return table.read()
