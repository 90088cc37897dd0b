"""Check that streaming jobs produce the same tables regardless of input order, batching and restarts.

The malformed responses and files are synthetic.
"""

from __future__ import annotations

import random
import time
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from shelfpress.schemas import INPUT_TABLE_SCHEMAS
from shelfpress.session import run_concurrently
from shelfpress.settings import MarkupConfig, TriggerConfig
from shelfpress.sinks.keyed_table import KeyedTable, read_table
from shelfpress.streaming.pages import (
    stream_fetch_health,
    stream_new_links,
    stream_product_pages,
)
from shelfpress.streaming.publish import stream_publish_catalog
from shelfpress.streaming.responses import (
    stream_category_hits,
    stream_hit_detail_match,
    stream_translation_table,
)
from shelfpress.streaming.sessions import stream_crawl_sessions
from tests.builders import HTML_HEADER, at, hit, product_page, build_search_body, tabs
from tests.helpers import assert_same_rows, read_files, collect_rows, stop


def deliver(
    data_dir: str,
    target_dir: Path,
    streamed_tables: list[str],
    split_index: int,
    n_splits: int = 3,
) -> None:
    """Write one random split of each streamed table, including some rows duplicated from other splits."""
    for name in INPUT_TABLE_SCHEMAS:
        source = Path(data_dir, f"{name}.parquet")
        target = target_dir / f"{name}.parquet"
        if name in streamed_tables:
            table = pq.read_table(source)
            shuffled_indices = random.Random(7).sample(range(len(table)), len(table))
            target.mkdir(exist_ok=True)
            pq.write_table(
                table.take(
                    sorted(
                        {
                            *shuffled_indices[split_index::n_splits],
                            *shuffled_indices[:5],
                        }
                    )
                ),
                target / f"{split_index}.parquet",
            )
        elif not target.exists():
            target.symlink_to(source)


def fail_after_first_write(patch: pytest.MonkeyPatch) -> None:
    """Fail a micro-batch after its first table write, before Spark commits the batch."""
    original_write = KeyedTable.write

    def write_and_fail(table, *args, **kwargs):
        original_write(table, *args, **kwargs)
        stop()

    patch.setattr(KeyedTable, "write", write_and_fail)


@pytest.mark.parametrize(
    ("job", "streamed"),
    [
        (stream_product_pages, ["captured_pages"]),
        (stream_new_links, ["captured_pages"]),
        (stream_fetch_health, ["captured_pages"]),
        (stream_crawl_sessions, ["captured_pages"]),
        (stream_category_hits, ["search_responses"]),
        (stream_translation_table, ["translation_pages"]),
        (stream_hit_detail_match, ["search_responses", "detail_responses"]),
        (stream_publish_catalog, ["catalog_files"]),
    ],
)
def test_out_of_order_batches_with_restart_match_single_batch(
    job, streamed, spark, data_dir, result_of, tmp_path, monkeypatch
):
    deliver(data_dir, tmp_path, streamed, 0)
    job(spark, str(tmp_path), tmp_path / "out")
    deliver(data_dir, tmp_path, streamed, 1)
    deliver(data_dir, tmp_path, streamed, 2)
    single_batch_rows = result_of(job)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        fail_after_first_write(patch)
        job(spark, str(tmp_path), tmp_path / "out", TriggerConfig(files_per_batch=1))
    assert_same_rows(
        collect_rows(
            job(
                spark, str(tmp_path), tmp_path / "out", TriggerConfig(files_per_batch=1)
            )
        ),
        single_batch_rows,
    )


def test_running_stream_ingests_new_files_until_stopped(spark, crawl, tmp_path):
    crawl.page("p", "first")
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            stream_fetch_health,
            spark,
            crawl.write(),
            tmp_path / "out",
            TriggerConfig(interval="1 second"),
        )
        while not spark.streams.active and not future.done():
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            crawl.page("p", "second")
            crawl.write()
            query.processAllAvailable()
        finally:
            query.stop()
        assert future.result().select("n_fetches").collect() == [(2,)]


def test_concurrent_streams_all_use_rocksdb_state_store(spark, crawl, tmp_path):
    crawl.page("p", "")
    output_dirs = [tmp_path / name for name in "abc"]
    data_dir = crawl.write()
    run_concurrently(
        spark,
        *(
            partial(stream_fetch_health, spark, data_dir, output_dir)
            for output_dir in output_dirs
        ),
    )
    assert all(
        "RocksDB" in (output_dir / "checkpoint/offsets/0").read_text()
        for output_dir in output_dirs
    )
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_late_capture_does_not_restore_deleted_product(spark, crawl, tmp_path):
    for minutes, page, expected in (
        (1, product_page("Coat", "Ref. 1"), 1),
        (3, "Gone", 0),
        (2, "<li>Ref. 1", 0),
    ):
        crawl.page("p", page, at(minutes))
        assert (
            stream_product_pages(spark, crawl.write(), tmp_path / "out").count()
            == expected
        )


@pytest.mark.parametrize(
    ("markup", "expected"),
    [
        (
            MarkupConfig(),
            {"split": "Réf. 1", "code": "AAA-BBB-CCC/DDD M", None: "Ref. 2"},
        ),
        (MarkupConfig(article_pattern="^SKU"), {"sku": "SKU 7"}),
        (
            MarkupConfig(recover_articles=True),
            {
                "split": "Réf. 1",
                "code": "AAA-BBB-CCC/DDD M",
                None: "Ref. 2",
                "sku": "SKU 7",
            },
        ),
    ],
)
def test_product_stream_extracts_articles_in_all_configured_formats(
    markup, expected, spark, crawl
):
    pages = {
        "split": "<li><b>R</span>&eacute;f. 1",
        "code": "<li>AAA-BBB-CCC/DDD M",
        "sku": tabs("<ul><li>Lined<li>SKU 7<li>end</ul>"),
        None: product_page("Coat", "Ref. 2"),
        "empty": "",
        "failed": None,
    }
    for url, page in pages.items():
        crawl.page(url, page)
        crawl.repeat_last("captured_pages")
    products = (
        stream_product_pages(spark, crawl.write(), markup=markup)
        .select("url", "article")
        .collect()
    )
    assert dict(products) == expected and len(products) == len(expected)


def test_late_capture_merges_two_sessions(spark, crawl, tmp_path):
    for minutes in (10, 70):
        crawl.page("p", "", at(minutes))
    crawl.page("p", "", at(100, microseconds=1))
    assert stream_crawl_sessions(spark, crawl.write(), tmp_path / "out").count() == 3
    crawl.page("q", None, at(40))
    merged_session, last_session = collect_rows(
        stream_crawl_sessions(spark, crawl.write(), tmp_path / "out").orderBy(
            "started_at"
        )
    )
    assert list(merged_session.values()) == ["alpha", at(10), at(70), 3, 2, 1]
    assert last_session["n_fetches"] == 1


def test_batch_does_not_read_unaffected_date_partitions(spark, crawl, tmp_path):
    week_minutes = 7 * 24 * 60
    for minutes in (0, week_minutes):
        crawl.search("beta", "bags", build_search_body(hit("S1")), at(minutes))
    stream_hit_detail_match(spark, crawl.write(), tmp_path / "out")
    first_day_file, _ = sorted((tmp_path / "out/events").rglob("*.parquet"))
    first_day_file.write_text("unreadable")
    for microseconds in (-1, 2000, 90_000_000):
        crawl.detail("beta", "S1_C1", "{}", at(week_minutes, microseconds))
    matches_df = stream_hit_detail_match(
        spark, crawl.write(), tmp_path / "out"
    ).orderBy("response_id")
    assert [row.wait_ms for row in matches_df.collect()] == [None, 2]


def test_category_cleared_by_empty_response_ignores_late_data(spark, crawl, tmp_path):
    for minutes, hits, expected in (
        (1, [hit("S1"), hit("S2")], 2),
        (3, [], 0),
        (2, [hit("S3")], 0),
    ):
        crawl.search("beta", "bags", build_search_body(*hits), at(minutes))
        crawl.search("beta", "bags", "{", at(9))
        assert (
            stream_category_hits(spark, crawl.write(), tmp_path / "out").count()
            == expected
        )
    assert [
        row.body for row in read_table(spark, tmp_path / "out/quarantine").collect()
    ] == ["{"] * 3


def test_processed_files_are_not_republished(spark, crawl, tmp_path):
    crawl.file("alpha", "coats.csv", f"{HTML_HEADER}\nA1;;;;;-;[]\n")
    stream_publish_catalog(spark, crawl.write(), tmp_path / "out")
    first_document = tmp_path / "out/html/alpha/ALPHA-coats--0.html"
    written_at = first_document.stat().st_mtime_ns
    crawl.file("alpha", "refused.txt", "text")
    crawl.file("alpha", "hats.csv", f"{HTML_HEADER}\nA2;;;;;-;[]\n")
    assert stream_publish_catalog(spark, crawl.write(), tmp_path / "out").count() == 2
    assert (
        len(read_files(tmp_path / "out/html")) == 2
        and first_document.stat().st_mtime_ns == written_at
    )
    assert spark.read.parquet(str(tmp_path / "out/quarantine")).select(
        "file_name"
    ).collect() == [("refused.txt",)]
