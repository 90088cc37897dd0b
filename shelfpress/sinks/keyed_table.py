"""Parquet tables that support upserts and deletes by key."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfpress.operators.lookup import salted_join, prefilter_captures
from shelfpress.workspace import LARGE_ROW_WRITE_OPTIONS, Location


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table stored as immutable, versioned deltas with one directory per partition.

    ``partition`` is a SQL expression over the keys with bounded cardinality; it defaults to a hash. A version is
    committed only after its manifest lists every partition's directories, so an interrupted write has no effect.
    A partition with more than ``max_folders`` deltas compacts the newest ones, stopping at the first older delta
    that exceeds their combined size. This avoids rewriting the whole table.
    """

    location: Location
    keys: Sequence[str]
    schema: str
    partition: str | None = None
    max_folders: int = 8

    def has(self, version: int) -> bool:
        return (self.location / f"v{version:08d}/_SUCCESS").exists()

    def next_version(self) -> int:
        latest = max(
            (
                int(name[1:])
                for name in self.location.children()
                if name[1:].isdecimal()
            ),
            default=0,
        )
        return latest + 1 if self.has(latest) else latest

    def read(
        self, version: int | None = None, wanted: DataFrame | None = None
    ) -> DataFrame:
        """Read the snapshot at ``version`` (default: latest), pruning partitions by the ``wanted`` keys if given."""
        manifest = self._folders(
            self.next_version() - 1 if version is None else version
        )
        if wanted is not None and manifest:
            partition_values = wanted.select(self._part()).distinct().collect()
            manifest = {
                value: manifest.get(f"_part={value}", {})
                for (value,) in partition_values
            }
        deltas = self._stored(
            [name for dir_sizes in manifest.values() for name in dir_sizes]
        )
        deltas = (
            deltas
            if wanted is None
            else prefilter_captures(deltas, wanted, wanted.columns)
        )
        latest = (
            self._merged(deltas)
            if any(len(dir_sizes) > 1 for dir_sizes in manifest.values())
            else deltas
        )
        return latest.filter(~F.col("_deleted")).drop("_version", "_deleted")

    def write(
        self, version: int, changes: DataFrame, deleted: Column | bool = False
    ) -> None:
        """Upsert ``changes`` (one row per key) as the next version, unless that version is already committed.

        Rows where ``deleted`` is true are written as tombstones.
        """
        if self.has(version):
            return
        manifest = self._folders(version - 1)
        version_dir = f"v{version:08d}"
        self._add(
            changes.withColumns(
                {"_deleted": F.lit(deleted), "_version": F.lit(version)}
            ),
            version_dir,
            manifest,
        )
        dirs_to_compact = []
        for dir_sizes in (
            dir_sizes
            for dir_sizes in manifest.values()
            if len(dir_sizes) > self.max_folders
        ):
            newest_dirs = [dir_sizes.popitem(), dir_sizes.popitem()]
            while dir_sizes and [*dir_sizes.values()][-1] <= sum(
                size for _, size in newest_dirs
            ):
                newest_dirs.append(dir_sizes.popitem())
            dirs_to_compact += dict(newest_dirs)
        if dirs_to_compact:
            self._add(
                self._merged(self._stored(dirs_to_compact)), version_dir, manifest
            )
        layout = {
            "keys": list(self.keys),
            "schema": self.schema,
            "grouped": isinstance(self, GroupedTable),
        }
        (self.location / f"{version_dir}/_layout").write_note(
            json.dumps({**layout, "folders": manifest})
        )
        (self.location / f"{version_dir}/_SUCCESS").write_note("")

    def _part(self) -> Column:
        return (
            F.expr(self.partition)
            if self.partition
            else F.pmod(F.xxhash64(*self.keys), F.lit(16))
        )

    def _folders(self, version: int) -> dict[str, dict[str, int]]:
        return _layout(self.location, version)["folders"] if version >= 0 else {}

    def _add(
        self, df: DataFrame, version_dir: str, manifest: dict[str, dict[str, int]]
    ) -> None:
        writer = (
            df.withColumn("_part", self._part())
            .hint("rebalance", "_part")
            .write.partitionBy("_part")
        )
        writer.options(**LARGE_ROW_WRITE_OPTIONS).parquet(
            (data_dir := (self.location / version_dir).new_child("rows")).path
        )
        for partition in (
            name for name in data_dir.children() if name.startswith("_part=")
        ):
            manifest.setdefault(partition, {})[
                f"{version_dir}/{data_dir.name}/{partition}"
            ] = (data_dir / partition).n_bytes()

    def _stored(self, dirs: Sequence[str]) -> DataFrame:
        reader = self.location.spark.read.schema(
            f"{self.schema}, _deleted boolean, _version int"
        )
        return (
            reader.parquet(*((self.location / name).path for name in dirs))
            if dirs
            else reader.parquet().limit(0)
        )

    def _merged(self, deltas: DataFrame) -> DataFrame:
        latest = F.max_by(F.struct(*deltas.drop(*self.keys).columns), "_version").alias(
            "latest"
        )
        return (
            deltas.groupBy(*self.keys)
            .agg(latest)
            .select(*self.keys, "latest.*")
            .select(*deltas.columns)
        )


class GroupedTable(KeyedTable):
    """A ``KeyedTable`` with multiple rows per key, identified by the first non-key column and replaced as a group."""

    def replace(self, version: int, df: DataFrame, groups: DataFrame) -> None:
        """Overwrite ``groups`` with ``df``, clearing any group that has no rows in ``df``."""
        tombstones = groups.select(*self.keys, F.lit(True).alias("_deleted"))
        self.write(
            version,
            df.unionByName(tombstones, allowMissingColumns=True),
            F.isnotnull("_deleted"),
        )

    def _merged(self, deltas: DataFrame) -> DataFrame:
        latest = deltas.groupBy(*self.keys).agg(F.max("_version").alias("_version"))
        return salted_join(
            deltas, latest, latest.columns, deltas.drop(*self.keys).columns[:1], "inner"
        )[deltas.columns]


def _layout(location: Location, version: int) -> dict:
    if (layout_json := (location / f"v{version:08d}/_layout").read_note()) is None:
        raise FileNotFoundError(
            f"There is no keyed table in {location.path}, or it lacks a version."
        )
    return json.loads(layout_json)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest snapshot of the keyed or grouped table at ``path``. Safe to call during a concurrent write."""
    location = Location(spark, str(path))
    layout = _layout(location, KeyedTable(location, [], "").next_version() - 1)
    return (GroupedTable if layout["grouped"] else KeyedTable)(
        location, layout["keys"], layout["schema"]
    ).read()
