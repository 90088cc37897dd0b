"""Create a Parquet table with many small partitions on a disk or mount shared by all executors.

Without its native library, Hadoop spawns a ``chmod`` process for every local directory and file, and the driver then
commits the directories one by one. Both cost far more than writing a small partition. Instead, tasks write the files
with Arrow and the driver commits with a single rename. Spark can read and overwrite the result like any other table.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from shelfpress.session import limit_arrow_batch_size
from shelfpress.workspace import Location, delete_on_exit, resolve_executor_filesystem

NULL_PARTITION_NAME = "__HIVE_DEFAULT_PARTITION__"
# Characters that are percent-encoded in Hive-style partition directory names.
_ESCAPED_CHARS_RE = re.compile(r"""[\x01-\x1f\x7f"#%'*/:=?\\{\[\]^]""")
_PARQUET_OPTIONS = {"store_schema": False, "write_page_checksum": True}


def _folder(name: str, value: bytes | None) -> str:
    text = value.decode("utf-8", "replace") if value else NULL_PARTITION_NAME
    return f"{name}=" + _ESCAPED_CHARS_RE.sub(
        lambda match: f"%{ord(match[0]):02X}", text
    )


def _group_batches_by_key(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Yield ``(key, data)`` for consecutive rows with the same key. The key columns follow those in ``schema``."""
    for batch in batches:
        data = pa.RecordBatch.from_arrays(batch.columns[: len(schema)], schema=schema)
        offset = 0
        for key, group in groupby(
            zip(*(column.to_pylist() for column in batch.columns[len(schema) :]))
        ):
            n_rows = sum(1 for _ in group)
            yield key, data.slice(offset, n_rows)
            offset += n_rows


def create_partitioned_table(
    df: DataFrame, table: Location, partition_cols: Sequence[str], file_index: Column
) -> None:
    """Create ``table``, which must not exist yet, partitioned by the string columns ``partition_cols``.

    Each task writes one file per partition and ``file_index`` in its input. The table is committed atomically.
    Rows arrive in small batches (see ``limit_arrow_batch_size``), so task memory does not grow with input size.
    """
    limit_arrow_batch_size(df.sparkSession)
    staging_dir = delete_on_exit(table.parent.new_child(f".{table.name}"))
    uri = staging_dir.uri
    data_schema = df.drop(*partition_cols).schema.toNullable()
    arrow_schema = to_arrow_schema(data_schema)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (file_system, root), partition_id = (
            resolve_executor_filesystem(uri),
            TaskContext.get().partitionId(),
        )
        # Two attempts of a task may run concurrently, so each writes to its own hidden temporary file.
        temp_name = f".{uuid.uuid4().hex}"
        for file_number, (key, group) in enumerate(
            groupby(_group_batches_by_key(batches, arrow_schema), itemgetter(0))
        ):
            file_system.create_dir(
                partition_dir := "/".join([root, *map(_folder, partition_cols, key)])
            )
            with pq.ParquetWriter(
                f"{partition_dir}/{temp_name}",
                arrow_schema,
                file_system,
                **_PARQUET_OPTIONS,
            ) as writer:
                for _, batch in group:
                    writer.write_batch(batch)
            file_system.move(
                f"{partition_dir}/{temp_name}",
                f"{partition_dir}/part-{partition_id:05d}-{file_number:05d}.parquet",
            )
        pa.default_memory_pool().release_unused()
        yield from ()

    keys = [*(F.col(name).cast("binary") for name in partition_cols), file_index]
    key_names = [f"_key{i}" for i in range(len(keys))]
    keyed = df.select(
        *data_schema.names, *(key.alias(name) for key, name in zip(keys, key_names))
    )
    keyed.sortWithinPartitions(*key_names).mapInArrow(
        write_partition, "done boolean"
    ).write.mode("append").format("noop").save()
    (staging_dir / "_SUCCESS").write_note("")
    staging_dir.move_to(table)
