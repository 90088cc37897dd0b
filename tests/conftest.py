"""Shared fixtures, including the SparkSession and a directory of sample tables with added edge-case rows."""

from __future__ import annotations

import os
import shutil
from concurrent.futures import ThreadPoolExecutor, wait
from pathlib import Path

import pytest

from shelfpress.schemas import INPUT_TABLE_SCHEMAS
from shelfpress.session import build_session
from tests.awkward import add_edge_case_rows
from tests.brute_force import BruteForceReference
from tests.builders import CrawlBuilder
from tests.helpers import collect_rows


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "8g",
        "spark.ui.showConsoleProgress": "false",
        # Results must not depend on the session time zone, so test with one that has a half-hour offset.
        "spark.sql.session.timeZone": "Asia/Kolkata",
        # Each plan runs once on small data, so the optimizing JIT compiler is not worth its overhead.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir(spark, tmp_path_factory) -> str:
    crawl = CrawlBuilder(tmp_path_factory.mktemp("tables"))
    add_edge_case_rows(crawl)
    crawl.write()
    for name in INPUT_TABLE_SCHEMAS:
        sample_path = Path(os.environ["TEST_DATA_DIR"], "sf0.01", f"{name}.parquet")
        shutil.copyfile(sample_path, crawl.folder / sample_path.name / "sample.parquet")
    return str(crawl.folder)


@pytest.fixture(scope="session")
def brute_force(data_dir) -> BruteForceReference:
    return BruteForceReference(data_dir)


@pytest.fixture(scope="session")
def result_of(request, spark, data_dir):
    """Yield a function that returns a job's cached output rows for ``data_dir``.

    A small job leaves most cores idle, so the jobs in the selected tests' ``job`` parameters run concurrently.
    """
    with ThreadPoolExecutor(max_workers=4) as pool:
        futures = {}

        def submit_job(job):
            if job not in futures:
                futures[job] = pool.submit(lambda: collect_rows(job(spark, data_dir)))
            return futures[job]

        for test in request.session.items:
            if "result_of" in test.fixturenames and "job" in test.fixturenames:
                submit_job(test.callspec.params["job"])
        wait(futures.values())
        yield lambda job: submit_job(job).result()


@pytest.fixture
def crawl(spark, tmp_path) -> CrawlBuilder:
    """Return a builder containing only an HTML shop ``alpha`` and a JSON shop ``beta``."""
    crawl = CrawlBuilder(tmp_path / "tables")
    crawl.shop("alpha", "html")
    crawl.shop("beta", "json")
    return crawl


@pytest.fixture
def scattered(spark):
    """Return a session with auto-broadcast and partition coalescing off, so small inputs get large-data plans."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return session
