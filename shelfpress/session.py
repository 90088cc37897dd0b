"""Spark session helpers and recommended settings. The jobs also run on any other session."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # HTML compresses about tenfold, so even a small shuffle block is expensive to parse.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Pages and images can be hundreds of kilobytes each; the default batch of 4096 rows would take gigabytes.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    # A single collection run generates more classes than the default codegen cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # No job adds classes to its session, so codegen can skip session-specific class lookups.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 4 << 20


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start or reuse a session. Leave ``master`` unset under ``spark-submit``."""
    builder = SparkSession.builder.appName("shelfpress")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to ``ARROW_BATCH_BYTES``, unless the session already sets a limit.

    By default a batch grows with its partition up to 64 MB, and a worker uses several times that in memory. Oversized
    rows are not split. Spark reads the setting at execution time, not when the plan is built, so it is never reset.
    """
    if spark.conf.get(ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(ARROW_BATCH_SETTING, ARROW_BATCH_BYTES)


def run_concurrently(spark: SparkSession, *steps: Callable[[], T]) -> list[T]:
    """Run independent steps concurrently to use otherwise idle cores, and return their results in order."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]
