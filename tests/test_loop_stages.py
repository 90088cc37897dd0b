"""Tests that iteration checkpoints use bounded storage and are preserved when an iteration fails."""

from __future__ import annotations

import time
from glob import glob

import pytest
from pyspark.sql import functions as F

from shelfpress.workspace import Location, IterationCheckpoints, stage


def test_retains_only_latest_checkpoint(spark):
    df = initial_df = stage(spark.range(3))
    checkpoints, files = IterationCheckpoints(), []
    for _ in range(3):
        intermediate_df = checkpoints.add(df.withColumn("id", F.col("id") + 1))
        df = checkpoints.replace_all(intermediate_df.withColumn("id", F.col("id") * 2))
        files += [intermediate_df.inputFiles()[0], df.inputFiles()[0]]
    assert [Location(spark, file).exists() for file in files] == [False] * 5 + [True]
    assert sorted(df.collect()) == [(14,), (22,), (30,)] and initial_df.count() == 3


def test_failed_iteration_preserves_previous_checkpoint(spark):
    checkpoints = IterationCheckpoints()
    df = checkpoints.replace_all(spark.range(3))
    with pytest.raises(Exception, match="stopped"):
        checkpoints.replace_all(df.filter(F.raise_error("stopped").isNull()))
    assert df.count() == 3


def test_checkpoint_removes_shuffle_files_and_leaves_config_unchanged(spark):
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def list_shuffle_files() -> set[str]:
        return {
            file
            for local_dir in local_dirs
            for file in glob(f"{local_dir}/*/shuffle_*.data")
        }

    initial_files = list_shuffle_files()
    initial_conf = spark.conf.getAll
    checkpoints = IterationCheckpoints()
    df = checkpoints.add(spark.range(1000).repartition(3))
    # Spark removes shuffle files asynchronously.
    deadline = time.monotonic() + 3
    while list_shuffle_files() - initial_files and time.monotonic() < deadline:
        time.sleep(0.05)
    assert (
        not list_shuffle_files() - initial_files
        and spark.conf.getAll == initial_conf
        and df.count() == 1000
    )
    checkpoints.clear()
    assert not Location(spark, df.inputFiles()[0]).exists()
