"""Read directories of raw files into DataFrames with the same schemas as the jobs' Parquet inputs."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from shelfpress.functions.images import image_format
from shelfpress.functions.names import (
    ENCODED_NAMES_DIR,
    FALLBACK_NAMES_PATH,
    TEMP_FILE_PATTERN,
    safe_file_name,
)
from shelfpress.operators.lookup import salted_join
from shelfpress.session import get_shuffle_partitions
from shelfpress.settings import ALL_SITES
from shelfpress.workspace import Location, resolve_executor_filesystem, stage

_ENTRY_SCHEMA = pa.schema(
    {
        "raw_path": pa.binary(),
        "path": pa.string(),
        "is_file": pa.bool_(),
        "n_bytes": pa.int64(),
        "written_at": pa.timestamp("us", "UTC"),
    }
)
_BATCH_BYTES = 8 << 20


def _decode_utf8(col_name: str) -> Column:
    return F.make_valid_utf8(F.col(col_name).cast("string"))


def _to_entry_row(file_info: fs.FileInfo, raw_root: bytes) -> tuple:
    try:
        raw_path = file_info.path.encode()
    except UnicodeDecodeError as error:
        # Arrow only exposes a non-UTF-8 path through the decode error.
        raw_path = error.object
    rel_path = raw_path[len(raw_root) + 1 :]
    return (
        rel_path,
        rel_path.decode(errors="backslashreplace"),
        file_info.is_file,
        file_info.size,
        file_info.mtime,
    )


def _list_entries(paths: DataFrame, uri: str, recursive: bool) -> DataFrame:
    """List the entries under each relative ``raw_path``. A path that is not a directory yields its own entry.

    ``path`` is ``raw_path`` decoded as a string, with invalid UTF-8 bytes escaped.
    """

    def list_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = resolve_executor_filesystem(uri)
        raw_root = root.encode()
        for name in (
            name for batch in batches for name in batch["raw_path"].to_pylist()
        ):
            path = raw_root + b"/" + name if name else raw_root
            entries = [file_system.get_file_info(path)]
            if entries[0].type == fs.FileType.Directory:
                entries = file_system.get_file_info(
                    fs.FileSelector(path, recursive=recursive)
                )
            yield pa.RecordBatch.from_struct_array(
                pa.array(
                    [_to_entry_row(entry, raw_root) for entry in entries],
                    pa.struct(_ENTRY_SCHEMA),
                )
            )

    return paths.mapInArrow(list_entries, from_arrow_schema(_ENTRY_SCHEMA))


def _restore_original_names(files: DataFrame, root: Location) -> DataFrame:
    """Map a delivery's fallback names back to the originals, using the manifests stored alongside it."""
    reports = root.parent / "reports"
    manifests = [
        manifest.path
        for manifest in (reports / name / "manifest" for name in reports.children())
        if manifest.exists()
    ]
    if not manifests:
        return files
    manifest_entries = root.spark.read.schema(
        "path string, site string, file_name string"
    ).parquet(*manifests)
    renamed = manifest_entries.where(
        F.col("path") != F.concat_ws("/", "site", "file_name")
    ).distinct()
    original_names = {
        name: F.coalesce(f"true_{name}", name) for name in ("site", "file_name")
    }
    joined = files.join(
        renamed.toDF("path", "true_site", "true_file_name"), "path", "left"
    )
    return joined.withColumns(original_names).select(files.columns)


def list_site_folders(root: Location, site: str = ALL_SITES) -> DataFrame:
    """List the ``site``, ``file_name``, ``path``, ``n_bytes`` and ``written_at`` of every file of the selected sites.

    Listing runs on the executors and skips only temporary and checksum files. Spark's file sources would also skip
    empty files and names with a leading dot or underscore, which must be reported or published like any other.

    A file that cannot be mapped to a category has a ``problem``: ``misplaced`` if it is nested deeper than
    ``<site>/<file_name>`` or is outside any site directory, or ``bad_name`` if its path is not valid UTF-8,
    which can happen after extracting an old archive.
    """
    if not root.exists():
        raise FileNotFoundError(root.path)
    root_entry = root.spark.range(1, numPartitions=1).select(
        F.lit(b"").alias("raw_path")
    )
    top_level = _list_entries(root_entry, root.uri, recursive=False)
    if site != ALL_SITES:
        top_level = top_level.where(F.col("path") == safe_file_name(F.lit(site)))
    entries = _list_entries(
        top_level.repartition(get_shuffle_partitions(root.spark)),
        root.uri,
        recursive=True,
    )
    segments = F.split("path", "/")
    is_valid_utf8 = F.is_valid_utf8(F.col("raw_path").cast("string"))
    files = entries.where(
        F.col("is_file") & ~F.element_at(segments, -1).rlike(TEMP_FILE_PATTERN)
    ).select(
        F.when(F.size(segments) > 1, segments[0]).alias("site"),
        F.regexp_replace("path", "^[^/]*/", "").alias("file_name"),
        "path",
        "n_bytes",
        "written_at",
        F.when(F.size(segments) != 2, "misplaced")
        .when(~is_valid_utf8, "bad_name")
        .alias("problem"),
    )
    return stage(_restore_original_names(files, root))


def with_file_text(
    files: DataFrame, source_dir: Location, output_col: str
) -> DataFrame:
    """Add the full text of the file at each relative ``path`` as ``output_col``."""
    uri = source_dir.uri

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = resolve_executor_filesystem(uri)
        for batch in batches:
            contents, n_bytes = [], 0
            for stop, path in enumerate(batch["path"].to_pylist(), 1):
                with file_system.open_input_file(f"{root}/{path}") as file:
                    contents.append(file.read())
                if (
                    n_bytes := n_bytes + len(contents[-1])
                ) >= _BATCH_BYTES or stop == len(batch):
                    yield batch[stop - len(contents) : stop].append_column(
                        output_col, pa.array(contents, pa.binary())
                    )
                    contents, n_bytes = [], 0

    repartitioned = files.repartition(get_shuffle_partitions(source_dir.spark))
    contents = repartitioned.mapInArrow(
        read_files, f"{files.schema.toNullable().toDDL()}, {output_col} binary"
    )
    return contents.withColumn(output_col, F.col(output_col).cast("string"))


def with_file_digests(files: DataFrame, source_dir: Location) -> DataFrame:
    """Add the ``n_bytes`` and ``sha256`` of the file at each relative ``path``, streaming it in blocks."""
    uri = source_dir.uri

    @F.arrow_udf("n_bytes bigint, sha256 string")
    def compute_digests(paths: pa.Array) -> pa.Array:
        file_system, root = resolve_executor_filesystem(uri)
        sizes, digests = [], []
        for path in paths.to_pylist():
            with file_system.open_input_file(f"{root}/{path}") as stream:
                sizes.append(stream.size())
                digests.append(hashlib.file_digest(stream, "sha256").hexdigest())
        return pa.StructArray.from_arrays([sizes, digests], ["n_bytes", "sha256"])

    with_digests = files.repartition(
        get_shuffle_partitions(source_dir.spark)
    ).withColumn("file", compute_digests("path"))
    return with_digests.select(*files.columns, "file.*")


def is_export(spark: SparkSession, source_dir: str) -> bool:
    """Return whether ``source_dir`` was written by ``write_category_csv``."""
    root = Location(spark, str(source_dir))
    site_dirs = (root / name for name in root.children() if name.startswith("site="))
    return any(
        name.startswith("category=")
        for site_dir in site_dirs
        for name in site_dir.children()
    )


def read_exported_csv(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read ``write_category_csv`` output as rows of ``site``, ``file_name``, ``written_at`` and ``content``.

    A category may span multiple files, ordered by ``part``.
    """
    root = Location(spark, str(source_dir))
    part_numbers = F.regexp_extract_all(
        "_metadata.file_name", F.lit(r"(?<=^part-)\d+|\d+(?=\.csv$)"), 0
    )
    files = (
        spark.read.schema("value string, site string, category string")
        .text(root.path, wholetext=True)
        .select(
            "site",
            F.col("category").alias("folder"),
            F.col("_metadata.file_modification_time").alias("written_at"),
            part_numbers.cast("array<bigint>").alias("part"),
            _decode_utf8("value").alias("content"),
        )
    )
    category = (
        F.try_url_decode("folder")
        if (root / ENCODED_NAMES_DIR).exists()
        else F.col("folder")
    )
    if (root / FALLBACK_NAMES_PATH).exists():
        name_lookup = (
            spark.read.schema("folder string, category string")
            .parquet((root / FALLBACK_NAMES_PATH).path)
            .distinct()
        )
        files = salted_join(files, name_lookup, ["folder"], ["site", "part"])
        category = F.coalesce("category", category)
    return files.select(
        "site",
        F.concat(category, F.lit(".csv")).alias("file_name"),
        "written_at",
        "part",
        "content",
    )


def _read_mirror(spark: SparkSession, source_dir: str, scheme: str) -> DataFrame:
    """Read a site mirror laid out as ``<source_dir>/<host>/<path>``, reconstructing each file's URL."""
    root = Location(spark, str(source_dir))
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(root.path)
    )
    rel_path = F.substr("path", F.lit(len(root.uri) + 2))
    return files.select(
        F.xxhash64(rel_path).alias("id"),
        F.concat(F.lit(f"{scheme}://"), rel_path).alias("url"),
        F.col("modificationTime").alias("fetched_at"),
        "content",
    )


def read_saved_pages(
    spark: SparkSession, source_dir: str, site: str, scheme: str = "https"
) -> DataFrame:
    """Read a shop's pages from ``<source_dir>/<host>/<path>`` into the ``captured_pages`` schema."""
    return _read_mirror(spark, source_dir, scheme).select(
        F.col("id").alias("page_id"),
        F.lit(site).alias("site"),
        "url",
        "fetched_at",
        F.lit(None).cast("int").alias("status"),
        _decode_utf8("content").alias("html"),
    )


def read_saved_images(
    spark: SparkSession, source_dir: str, scheme: str = "https"
) -> DataFrame:
    """Read images from ``<source_dir>/<host>/<path>`` into the ``captured_images`` schema."""
    mime = F.concat(
        F.lit("image/"), F.nullif(image_format(F.col("content")), F.lit("other"))
    )
    images = _read_mirror(spark, source_dir, scheme)
    return images.select(
        F.col("id").alias("image_id"),
        "url",
        "fetched_at",
        mime.alias("mime"),
        "content",
    )
