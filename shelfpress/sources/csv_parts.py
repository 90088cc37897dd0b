"""Read category files of any size in splits aligned to record boundaries.

A newline inside a quoted field does not end a record, and a task starting mid-file cannot know whether it is inside
quotes. Each block is therefore scanned for both initial quote states (Ge et al., 2019). The scan results, a few bytes
per block, determine each block's actual state, and the splits between the resulting boundaries are read in parallel.
"""

from __future__ import annotations

import io
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from shelfpress.session import get_shuffle_partitions
from shelfpress.workspace import Location, resolve_executor_filesystem

BLOCK_BYTES = 8 << 20
# Longer than any valid header.
_HEADER_BYTES = 256
_FIELD_PATTERN = rb'(?:"(?:[^"]++|"")*+"|(?!"))[^;\n]*+'
_RECORD_RE = re.compile(rb"%b(?:;%b)*+\n" % (_FIELD_PATTERN, _FIELD_PATTERN))
_SCAN_RESULT_TYPE = pa.struct({"cut": pa.int64(), "ends_quoted": pa.bool_()})
_SCAN_RESULTS_TYPE = pa.struct(
    {"if_plain": _SCAN_RESULT_TYPE, "if_quoted": _SCAN_RESULT_TYPE}
)


def _find_record_boundary(
    lines: bytes, start: int, quoted: bool
) -> tuple[int | None, bool]:
    """Scan whole lines at offset ``start``; return the first record's offset, if any, and whether they end in quotes."""
    data = b'"' * quoted + lines
    end = 0
    boundary = None if quoted else 0
    while record := _RECORD_RE.match(data, end):
        end = record.end()
        boundary = record.end() - 1 if boundary is None else boundary
    return (
        start + boundary if boundary is not None and boundary < len(lines) else None
    ), end < len(data)


def _read_block_lines(file: pa.NativeFile, start: int, stop: int) -> tuple[bytes, int]:
    """Return the complete lines that start within a block, and the byte offset of the first one."""
    reader = io.BufferedReader(file)
    if start:
        reader.seek(start - 1)
        start += len(reader.readline(stop - start + 1)) - 1
    lines = reader.read(stop - start)
    return lines if lines[-1:] in (b"", b"\n") else lines + reader.readline(), start


def _compute_file_splits(files_df: DataFrame, uri: str, block_bytes: int) -> DataFrame:
    """Return one row per file split, with byte range [``part``, ``stop``). Single-block files are not scanned."""

    @F.arrow_udf(from_arrow_type(_SCAN_RESULTS_TYPE))
    def scan_blocks(
        paths: pa.Array, offsets: pa.Array, file_sizes: pa.Array
    ) -> pa.Array:
        (filesystem, root), results = resolve_executor_filesystem(uri), []
        for path, start, file_size in zip(
            paths.to_pylist(), offsets.to_pylist(), file_sizes.to_pylist()
        ):
            if file_size <= block_bytes:
                results.append(((0, False), (None, True)))
                continue
            with filesystem.open_input_file(f"{root}/{path}") as file:
                block = _read_block_lines(file, start, start + block_bytes)
            results.append(
                (
                    _find_record_boundary(*block, quoted=False),
                    _find_record_boundary(*block, quoted=True),
                )
            )
        return pa.array(results, _SCAN_RESULTS_TYPE)

    offsets = F.sequence(
        F.lit(0), F.greatest(F.col("n_bytes") - 1, F.lit(0)), F.lit(block_bytes)
    )
    blocks = files_df.withColumn("start", F.explode(offsets)).repartition(
        get_shuffle_partitions(files_df.sparkSession)
    )
    scanned = blocks.withColumn("found", scan_blocks("path", "start", "n_bytes"))

    # Each block either resets the quote state to a fixed value, preserves it, or toggles it.
    file_window = Window.partitionBy("path").orderBy("start")
    preceding = file_window.rowsBetween(Window.unboundedPreceding, -1)
    unquoted = F.col("found.if_plain")
    quoted = F.col("found.if_quoted")
    toggle_parity = (
        F.count_if(unquoted["ends_quoted"] & ~quoted["ends_quoted"]).over(preceding) % 2
        == 1
    )
    reset_state = F.when(
        unquoted["ends_quoted"] == quoted["ends_quoted"],
        unquoted["ends_quoted"] != F.col("turned"),
    )
    starts_quoted = F.coalesce(
        F.last(reset_state, ignorenulls=True).over(preceding), F.lit(False)
    ) != F.col("turned")
    boundary = F.when(starts_quoted, quoted["cut"]).otherwise(unquoted["cut"])
    splits = (
        scanned.withColumn("turned", toggle_parity)
        .withColumn("part", boundary)
        .where(F.isnotnull("part"))
    )
    return splits.select(
        *files_df.columns,
        "part",
        F.coalesce(F.lead("part").over(file_window), "n_bytes").alias("stop"),
    )


def read_in_parts(files: DataFrame, folder: Location) -> DataFrame:
    """Read ``files`` (relative ``path`` and size ``n_bytes``) into one row per ``part``, with its ``content``.

    Parts are identified by their starting byte offset. The header line is prepended to every part after the first, so
    each can be parsed as a standalone file. A part holds about ``BLOCK_BYTES``, unless a single record is longer.
    """
    uri = folder.uri

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = resolve_executor_filesystem(uri)
        for row in (batch.slice(i, 1) for batch in batches for i in range(len(batch))):
            path, start, stop = (
                row[name][0].as_py() for name in ("path", "part", "stop")
            )
            with filesystem.open_input_file(f"{root}/{path}") as file:
                header = (
                    b"".join(file.read(_HEADER_BYTES).partition(b"\n")[:2])
                    if start
                    else b""
                )
                yield row.append_column(
                    "content",
                    pa.array([header + file.read_at(stop - start, start)], pa.binary()),
                )

    splits = _compute_file_splits(files, uri, BLOCK_BYTES).repartition(
        get_shuffle_partitions(folder.spark)
    )
    parts = splits.mapInArrow(
        read_splits, f"{splits.schema.toNullable().toDDL()}, content binary"
    ).drop("stop")
    return parts.withColumn(
        "content", F.make_valid_utf8(F.col("content").cast("string"))
    )


def merge_part_records(records: DataFrame) -> DataFrame:
    """Renumber per-part ``parse_records`` output to file-level positions. Records in a first part are not shuffled."""
    counts = records.groupBy("path", "part").agg(F.count("item_pos").alias("n_records"))
    offset = F.sum("n_records").over(
        Window.partitionBy("path").orderBy("part")
    ) - F.col("n_records")
    later_records = records.where((F.col("part") > 0) & F.isnotnull("item_pos"))
    with_offsets = later_records.join(
        counts.select("path", "part", offset.alias("n_earlier")), ["path", "part"]
    )
    renumbered = with_offsets.withColumn(
        "item_pos", F.col("item_pos") + F.col("n_earlier")
    ).drop("n_earlier")
    return records.where(F.col("part") == 0).unionByName(renumbered)
