"""Write files with custom names from the executors, since Spark's writers cannot set file names."""

from __future__ import annotations

import hashlib
import posixpath
import uuid
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from functools import cache

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfpress.functions.names import safe_file_name
from shelfpress.session import get_shuffle_partitions
from shelfpress.workspace import Location, resolve_executor_filesystem, stage

_BUFFER_BYTES = 1 << 20


def site_relative_path(file_name: Column) -> Column:
    """Build the relative path ``<site>/<file_name>``, sanitizing both segments to prevent path traversal."""
    return F.concat(
        safe_file_name(F.col("site")), F.lit("/"), safe_file_name(file_name)
    )


@contextmanager
def _open_atomic(file_system: fs.FileSystem, path: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temporary file and rename it, so readers and retries never see a partial file."""
    temp_path = f"{posixpath.dirname(path)}/.{uuid.uuid4().hex}.draft"
    stream = file_system.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    )
    try:
        with stream:
            yield stream
    except BaseException:
        file_system.delete_file(temp_path)
        raise
    file_system.move(temp_path, path)


def write_files_lazily(
    df: DataFrame,
    output_dir: Location,
    path: Column,
    content: Column,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return the ``path`` and ``keep`` columns of ``df``, writing the files on evaluation (see ``write_files``).

    This lets a job track its files in the same pass that writes them. Evaluate the result exactly once and in full.
    """
    output_dir.create()
    uri = output_dir.uri

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = resolve_executor_filesystem(uri)
        create_dir = cache(file_system.create_dir)
        current_path = None
        with ExitStack() as stack:
            for batch in batches:
                for rel_path, chunk in zip(batch["path"].to_pylist(), batch["content"]):
                    if rel_path != current_path:
                        stack.close()
                        create_dir(posixpath.dirname(f"{root}/{rel_path}"))
                        stream, current_path = (
                            stack.enter_context(
                                _open_atomic(file_system, f"{root}/{rel_path}")
                            ),
                            rel_path,
                        )
                    stream.write(chunk.as_py())
                yield batch.drop_columns("content")

    chunks = df.select(
        path.alias("path"), *keep, content.cast("binary").alias("content")
    )
    return chunks.mapInArrow(write_partition, chunks.drop("content").schema)


def write_files(
    df: DataFrame, output_dir: Location, path: Column, content: Column
) -> None:
    """Write ``content`` (text as UTF-8) to the relative ``path``, overwriting any existing file.

    Consecutive rows in a partition that share a path are chunks of one file. They are streamed, so the file
    is not limited by row size or available memory.
    """
    _force_evaluation(write_files_lazily(df, output_dir, path, content))


def concat_part_files(
    parts: DataFrame, source_dir: Location, output_dir: Location
) -> DataFrame:
    """Concatenate the ``part`` files in ``source_dir``, sorted by name, into each ``path`` in ``output_dir``.

    Returns each ``path`` with the ``n_bytes`` and ``sha256`` of the output file.
    """
    output_dir.create()
    source_uri = source_dir.uri
    output_uri = output_dir.uri

    def concat_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (source_fs, source_root), (output_fs, output_root) = (
            resolve_executor_filesystem(source_uri),
            resolve_executor_filesystem(output_uri),
        )

        def concat_file(path: str, parts: list[str]) -> dict:
            output_fs.create_dir(posixpath.dirname(f"{output_root}/{path}"))
            digest, n_bytes = hashlib.sha256(), 0
            with _open_atomic(output_fs, f"{output_root}/{path}") as stream:
                for name in sorted(parts):
                    with source_fs.open_input_stream(
                        f"{source_root}/{name}", compression=None
                    ) as part_file:
                        while block := part_file.read(_BUFFER_BYTES):
                            digest.update(block)
                            n_bytes += stream.write(block)
            return {"path": path, "n_bytes": n_bytes, "sha256": digest.hexdigest()}

        return (
            pa.RecordBatch.from_pylist(
                [concat_file(**row) for row in batch.to_pylist()]
            )
            for batch in batches
        )

    files = (
        parts.groupBy("path")
        .agg(F.collect_set("part").alias("parts"))
        .repartition(get_shuffle_partitions(output_dir.spark))
    )
    return stage(
        files.mapInArrow(concat_partition, "path string, n_bytes bigint, sha256 string")
    )


def remove_own_files(df: DataFrame, output_dir: Location, path: Column) -> None:
    """Delete files written earlier in this run. Raises ``ValueError`` unless the run created ``output_dir``."""
    if not output_dir.fresh:
        raise ValueError(
            f"{output_dir.path} was not created by this run, so nothing in it is removed."
        )
    uri = output_dir.uri

    def delete_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = resolve_executor_filesystem(uri)
        for batch in batches:
            for file_info in file_system.get_file_info(
                [f"{root}/{name}" for name in batch.column(0).to_pylist()]
            ):
                if file_info.is_file:
                    file_system.delete_file(file_info.path)
        return iter(())

    _force_evaluation(
        df.select(path.alias("path")).mapInArrow(delete_files, "done boolean")
    )


def _force_evaluation(df: DataFrame) -> None:
    df.write.format("noop").mode("append").save()
