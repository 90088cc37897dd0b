"""Storage locations for job output and intermediate results.

Anything that must survive executor loss is written to storage shared by the whole cluster: either a
caller-specified folder or a new one under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from urllib.parse import quote

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# By default Parquet buffers 100 rows before checking the page size, and a single row may be a whole document.
LARGE_ROW_WRITE_OPTIONS = {"parquet.page.size.row.check.min": "1"}

# Top-level entries that Spark's writers create in a table or saved model folder.
_SPARK_OUTPUT_PATTERN = re.compile(
    r"\.?(part-.*|_SUCCESS.*)|_temporary|\.spark-staging-.*|\w+=.*|metadata|stages"
)


@dataclass(frozen=True)
class Location:
    """A file or folder on any file system that Spark can access. ``location / "name"`` returns a child location.

    ``fresh`` is true inside a folder created by this run. Files are only ever deleted from such folders.
    """

    spark: SparkSession
    path: str
    fresh: bool = False

    def __truediv__(self, name: str) -> Location:
        return replace(self, path=f"{self.path.rstrip('/')}/{name}")

    def new_child(self, prefix: str) -> Location:
        """Return a uniquely named subfolder, so that writing to it cannot overwrite existing data."""
        return replace(self / f"{prefix}-{uuid.uuid4().hex}", fresh=True)

    @property
    def name(self) -> str:
        return self.path.rstrip("/").rpartition("/")[2]

    def _open(self):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    @property
    def uri(self) -> str:
        """The fully qualified URI, which resolves the same way on every node."""
        file_system, path = self._open()
        return file_system.makeQualified(path).toString()

    @property
    def parent(self) -> Location:
        return Location(self.spark, self.uri.rpartition("/")[0])

    def takes_any_name(self) -> bool:
        """Return whether non-ASCII file names are supported. On a local disk, the JVM must start with a UTF-8 locale."""
        encoding = self.spark._jvm.java.lang.System.getProperty("sun.jnu.encoding")
        return encoding == "UTF-8" or not self.is_local()

    def is_local(self) -> bool:
        """Return whether this is on a local disk or mount, rather than a remote store accessed through Hadoop."""
        return self.uri.startswith("file:")

    def exists(self) -> bool:
        file_system, path = self._open()
        return file_system.exists(path)

    def n_bytes(self) -> int:
        """Return the size in bytes of this file, or of all files in this folder."""
        file_system, path = self._open()
        return file_system.getContentSummary(path).getLength()

    def modified_at(self) -> int:
        """Return the modification time of this file, or of this folder's listing, in epoch milliseconds."""
        file_system, path = self._open()
        return file_system.getFileStatus(path).getModificationTime()

    def create(self) -> None:
        file_system, path = self._open()
        file_system.mkdirs(path)

    def move_to(self, target: Location) -> None:
        """Rename a folder created by this run to ``target``, which must not already exist."""
        file_system, path = self._open()
        if (
            not self.fresh
            or target.exists()
            or not file_system.rename(path, target._open()[1])
        ):
            raise OSError(f"{self.path} cannot become {target.path}.")

    def children(self) -> list[str]:
        """Return the entry names in this folder, or an empty list if it does not exist."""
        file_system, path = self._open()
        if not file_system.exists(path):
            return []
        return [status.getPath().getName() for status in file_system.listStatus(path)]

    def read_note(self) -> str | None:
        """Return the text of a small progress marker file, or None if it does not exist."""
        file_system, path = self._open()
        if not file_system.exists(path):
            return None
        stream = file_system.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_note(self, text: str) -> None:
        file_system, path = self._open()
        stream = file_system.create(path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()


def resolve_executor_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a ``Location.uri`` to a PyArrow file system and path, for Python code running on an executor."""
    scheme, authority, path = re.fullmatch(
        r"(?s)([\w+.-]+):(?://([^/]*))?(.*)", uri
    ).groups()
    file_system, root = fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{authority or ''}/"
    )
    return file_system, root.rstrip("/") + path


def delete_on_exit(folder: Location) -> Location:
    """Schedule a folder for deletion on application exit. Raise ``ValueError`` unless this run created it."""
    if not folder.fresh:
        raise ValueError(
            f"{folder.path} was not created by this run, so it is not removed."
        )
    file_system, path = folder._open()
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return folder


def shared_folder(spark: SparkSession) -> Location:
    """Return the cluster's checkpoint folder. If unset, only local mode falls back to a temporary one, deleted on exit."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise ValueError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
            )
        checkpoint_dir = (
            configured_dir
            or delete_on_exit(
                Location(spark, tempfile.mkdtemp(prefix="shelfpress-"), fresh=True)
            ).path
        )
        sc.setCheckpointDir(checkpoint_dir)
    return Location(spark, configured_dir or sc.getCheckpointDir())


def resolve_output_folder(
    spark: SparkSession, output: str | None, job_name: str
) -> Location:
    """Return the ``output`` folder if given, otherwise a new folder for this run of the job."""
    if output is not None:
        return Location(spark, str(output))
    return shared_folder(spark).new_child(job_name)


def scratch_folder(spark: SparkSession, prefix: str) -> Location:
    """Create an empty folder in shared storage that is deleted on application exit."""
    return delete_on_exit(resolve_output_folder(spark, None, prefix))


def get_report_folder(folder: Location, site: str) -> Location:
    """Return the report folder for a site filter, so that a run for one site does not overwrite the others' reports."""
    return folder / "reports" / f"for-{quote(site, safe='')}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to shared storage to avoid recomputing it on reuse or executor loss."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def prepare_overwrite_path(folder: Location) -> str:
    """Check that ``folder`` is safe to overwrite and return its path.

    The first write creates a hidden ownership marker next to the folder. Raise ``FileExistsError`` if the folder
    has content (even a table) but no marker, or if files other than Spark output have been added since.
    """
    parent, name = folder.uri.rsplit("/", 1)
    marker = Location(folder.spark, f"{parent}/.{name}.shelfpress")
    has_marker = marker.exists()
    if unexpected_entries := [
        entry
        for entry in folder.children()
        if not (has_marker and _SPARK_OUTPUT_PATTERN.fullmatch(entry))
    ]:
        raise FileExistsError(
            f"{folder.path} holds {unexpected_entries[0]}, which no job wrote. Choose another output folder."
        )
    if not has_marker:
        marker.write_note(f"Each run writes {name} anew.")
    return folder.path


def write_table(df: DataFrame, table: Location) -> DataFrame:
    """Overwrite a Parquet table with ``df`` and return a DataFrame that reads it back."""
    df.write.mode("overwrite").parquet(prepare_overwrite_path(table))
    return df.sparkSession.read.schema(df.schema).parquet(table.path)


def stage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a temporary Parquet table that is deleted on application exit.

    The write costs slightly more than ``materialize``, but readers get column pruning and the optimizer gets
    accurate size statistics. This matters in loops, where propagated size estimates multiply without bound.
    """
    return _read_staged_table(scratch_folder(df.sparkSession, "stage"), df)


def _read_staged_table(table: Location, df: DataFrame) -> DataFrame:
    df.write.mode("append").parquet(table.path)
    return df.sparkSession.read.schema(df.schema).parquet(table.path)


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup after each query, unless the session configures it explicitly."""
    if was_unset := spark.conf.get(_SHUFFLE_CLEANUP_KEY, None) is None:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        if was_unset:
            spark.conf.unset(_SHUFFLE_CLEANUP_KEY)


class IterationCheckpoints:
    """Manages a loop's staged tables, limiting storage to two iterations regardless of the iteration count.

    Only folders created by this instance are deleted, and only once their replacement is complete. A table's shuffle
    files are cleaned up as soon as it is written; they would otherwise accumulate until the driver runs garbage collection.
    """

    def __init__(self) -> None:
        self._tables: list[Location] = []

    def add(self, df: DataFrame) -> DataFrame:
        """Like ``stage``, but the result is valid only until the next ``replace_all`` or ``clear`` returns."""
        self._tables.append(scratch_folder(df.sparkSession, "stage"))
        with _enable_shuffle_cleanup(df.sparkSession):
            return _read_staged_table(self._tables[-1], df)

    def replace_all(self, df: DataFrame) -> DataFrame:
        """Stage the full state of the next iteration, then delete all previously staged tables."""
        staged = self.add(df)
        self.clear(n_spared=1)
        return staged

    def clear(self, n_spared: int = 0) -> None:
        """Delete all staged tables except the ``n_spared`` most recent."""
        while len(self._tables) > n_spared:
            file_system, path = self._tables.pop(0)._open()
            file_system.delete(path, True)
