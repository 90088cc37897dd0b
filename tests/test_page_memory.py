"""Tests that page parsing uses bounded memory regardless of the number of pages per task. The pages are synthetic."""

from __future__ import annotations

import tracemalloc

import pyarrow as pa
import pytest
from pyspark.accumulators import AddingAccumulatorParam

from shelfpress.operators.extract import extract_fields, sole_texts
from shelfpress.plans.collect import replay_collection_as_of
from shelfpress.plans.collect_steps import union_sites
from shelfpress.plans.lineage import trace_product_sources
from shelfpress.plans.maintain import refresh_categories
from shelfpress.settings import Selector
from shelfpress.sinks.category_table import CategoryTable
from shelfpress.workspace import Location
from tests.builders import listing, product_page

MB = 1 << 20


def build_list_page(page_id: int, n_items: int) -> str:
    return "".join(f"<li>{page_id} {item:0200d}</li>" for item in range(n_items))


@pytest.fixture
def read_batches(spark, monkeypatch):
    """Return the function that ``extract_fields`` passes to ``mapInArrow``."""
    pages = spark.createDataFrame([], "number long, html string")
    monkeypatch.setattr(type(pages), "mapInArrow", lambda _, func, schema: func)
    return extract_fields(pages, items=sole_texts(Selector("li")))


@pytest.fixture
def crowded(spark):
    """Return a separate session with one shuffle partition to simulate the many rows per task of a large table."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 1)
    return session


@pytest.fixture
def batch_sizes(spark, monkeypatch):
    """Return an accumulator that records the size in bytes of every ``mapInArrow`` input batch."""
    sizes = spark.sparkContext.accumulator([], AddingAccumulatorParam([]))
    df_class = type(spark.range(0))
    map_in_arrow = df_class.mapInArrow

    def record_batch_size(batch: pa.RecordBatch) -> pa.RecordBatch:
        sizes.add([batch.nbytes])
        return batch

    def map_in_arrow_spy(df, func, schema):
        return map_in_arrow(
            df, lambda batches: func(map(record_batch_size, batches)), schema
        )

    monkeypatch.setattr(df_class, "mapInArrow", map_in_arrow_spy)
    return sizes


def test_peak_memory_does_not_scale_with_batch_size(read_batches):
    def measure_peak_memory(n_pages: int) -> int:
        batch = pa.record_batch(
            {
                "number": range(n_pages),
                "html": [build_list_page(n, 10).encode() for n in range(n_pages)],
            }
        )
        tracemalloc.start()
        try:
            assert sum(map(len, read_batches(iter([batch])))) == n_pages
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    assert measure_peak_memory(2000) < 2 * measure_peak_memory(200)


def test_extraction_preserves_rows_and_parses_every_page_fully(spark):
    sizes = [3] * 500 + [2000] + [0] * 1500 + [1, 2000, 2000, 2]
    rows = [
        (page_id, build_list_page(page_id, size) or None)
        for page_id, size in enumerate(sizes)
    ]
    pages = spark.createDataFrame(rows, "number long, html string").coalesce(1)
    actual = dict(extract_fields(pages, items=sole_texts(Selector("li"))).collect())
    assert actual == {
        page_id: [f"{page_id} {item:0200d}" for item in range(size)]
        for page_id, size in enumerate(sizes)
    }


def test_large_partition_is_split_into_small_arrow_batches(crowded, batch_sizes):
    pages = crowded.range(300, numPartitions=1).selectExpr(
        "id", "concat(repeat('x', 50000), '<li>', id) AS html"
    )
    actual = dict(extract_fields(pages, items=sole_texts(Selector("li"))).collect())
    assert actual == {page_id: [str(page_id)] for page_id in range(300)}
    assert max(batch_sizes.value) < 5 * MB < sum(batch_sizes.value)


def test_page_larger_than_batch_limit_is_not_truncated(crowded):
    pages = crowded.range(3, numPartitions=1).selectExpr(
        "id", f"concat(repeat('x', {9 * MB}), '<li>', id) AS html"
    )
    assert dict(extract_fields(pages, items=sole_texts(Selector("li"))).collect()) == {
        0: ["0"],
        1: ["1"],
        2: ["2"],
    }


def test_configured_batch_size_is_not_overridden(crowded):
    crowded.conf.set(conf_key := "spark.sql.execution.arrow.maxBytesPerBatch", "32m")
    extract_fields(
        crowded.createDataFrame([], "html string"), items=sole_texts(Selector("li"))
    )
    assert crowded.conf.get(conf_key) == "32m"


@pytest.fixture
def long_pages(crawl) -> str:
    """Write tables with one category of 300 product pages, 50 KB each, and return the data directory."""
    crawl.target("alpha", "coats", "https://alpha.example/en/coats")
    crawl.page(
        "https://alpha.example/en/coats",
        listing(*(f"p{page_id}" for page_id in range(300))),
    )
    for page_id in range(300):
        crawl.page(
            f"p{page_id}",
            "x" * 50_000 + product_page("Coat", f"Ref. {page_id}", "photo"),
        )
    return crawl.write()


def assert_all_articles(products) -> None:
    assert sorted(products.select("item_pos", "article").collect()) == [
        (n, f"Ref. {n}") for n in range(300)
    ]


def test_collection_reads_pages_in_small_batches(crowded, long_pages, batch_sizes):
    assert_all_articles(union_sites(crowded, long_pages))
    assert max(batch_sizes.value) < 5 * MB < sum(batch_sizes.value)


def test_lineage_tracing_reads_pages_in_small_batches(
    crowded, long_pages, batch_sizes, tmp_path
):
    assert_all_articles(trace_product_sources(crowded, long_pages, tmp_path / "out"))
    assert max(batch_sizes.value) < 5 * MB < sum(batch_sizes.value)


def test_refresh_reads_pages_in_small_batches(
    crowded, long_pages, batch_sizes, tmp_path
):
    assert_all_articles(refresh_categories(crowded, long_pages, tmp_path / "out"))
    assert max(batch_sizes.value) < 5 * MB < sum(batch_sizes.value)


def test_new_table_is_written_in_small_batches_without_prior_extraction(
    crowded, batch_sizes, tmp_path
):
    columns = [
        "'alpha' AS site",
        "'coats' AS category",
        "id AS item_pos",
        "concat(repeat('x', 50000), id) AS title",
    ]
    df = crowded.range(300).selectExpr(*columns)
    table = CategoryTable(
        Location(crowded, str(tmp_path / "products")), df.schema.toNullable().toDDL()
    )
    table.replace(df)
    assert sorted(table.read().collect()) == df.collect()
    assert max(batch_sizes.value) < 5 * MB < sum(batch_sizes.value)


def test_replay_reads_pages_in_small_batches(
    crowded, long_pages, batch_sizes, tmp_path
):
    assert_all_articles(replay_collection_as_of(crowded, long_pages, tmp_path / "out"))
    assert max(batch_sizes.value) < 5 * MB < sum(batch_sizes.value)
