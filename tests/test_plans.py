"""Tests for physical plan properties whose regressions would go unnoticed on small datasets."""

from __future__ import annotations

import re
from types import SimpleNamespace

import pytest

from shelfpress.operators.captures import current_pages
from shelfpress.settings import MarkupConfig
from shelfpress.sources.tables import Tables
from shelfpress.workspace import shared_folder
from tests.builders import at, listing
from tests.helpers import job_named


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def get_shuffled_columns(plan: str) -> list[str]:
    return re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", plan)


@pytest.mark.parametrize(
    "name", ["balanced_chunks", "image_audit", "product_details", "colour_facets"]
)
def test_native_jobs_avoid_python_udfs_cross_joins_and_single_partitions(
    name, scattered, data_dir, plan_of, monkeypatch
):
    monkeypatch.setattr("shelfpress.sources.tables.MAX_BROADCAST_SHOP_BYTES", 0)
    plan = plan_of(job_named(name)(scattered, data_dir))
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop|Broadcast|SinglePartition", plan
    )


def test_small_shop_table_avoids_shuffle_by_site(scattered, data_dir, plan_of):
    assert not get_shuffled_columns(
        plan_of(job_named("normalize_article_codes")(scattered, data_dir))
    )


@pytest.mark.parametrize(
    "name", ["product_page_fields", "recover_missing_articles", "extract_links"]
)
def test_pages_are_preaggregated_then_shuffled_and_parsed_once(
    name, scattered, data_dir, plan_of
):
    plan = plan_of(job_named(name)(scattered, data_dir))
    assert "partial_max_by" in plan and len(get_shuffled_columns(plan)) == 1
    assert len(re.findall(r"\) MapInArrow", plan)) == 1


def test_images_are_shuffled_only_by_url_and_by_product(scattered, data_dir, plan_of):
    shuffles = get_shuffled_columns(
        plan_of(job_named("attach_images")(scattered, data_dir))
    )
    assert (
        len(
            [
                columns
                for columns in shuffles
                if re.search("content|valueWithExtremumOrdering", columns)
            ]
        )
        == 2
    )


@pytest.mark.parametrize(
    "name", ["attach_images", "render_product_cards", "render_size_cards"]
)
def test_unused_images_are_filtered_before_any_sort_or_shuffle(
    name, scattered, data_dir, plan_of, monkeypatch
):
    monkeypatch.setattr("shelfpress.sources.tables.MAX_BROADCAST_SHOP_BYTES", 0)
    plan = plan_of(job_named(name)(scattered, data_dir))
    after_scan = plan[plan.index("captured_images.parquet") :]
    assert (
        re.search(r"LeftSemi|(Sort|Exchange)\nInput[^\n]*content", after_scan)[0]
        == "LeftSemi"
    )
    # Only the fixed-size filter is broadcast.
    assert re.findall(r"BroadcastExchange\nInput \[\d+\]: \[(\w+)", plan) == ["_word"]
    assert not re.search("Python|Arrow|Cartesian|NestedLoop|SinglePartition", plan)


def test_only_selected_page_tags_are_shuffled(spark, crawl):
    crawl.page(
        "p",
        f"<p>Long text</p><!-- {listing('decoy')} -->{listing('p1')}<a href='other'>",
    )
    pages_df = current_pages(
        Tables(spark, crawl.write())["captured_pages"],
        showing=[MarkupConfig().product_link],
    )
    assert pages_df.first().html == '<a class="product-thumbnail" href="p1">'


def test_unused_columns_are_pruned(scattered, data_dir, plan_of):
    schemas = re.findall(
        "ReadSchema: (.*)", plan_of(job_named("balanced_chunks")(scattered, data_dir))
    )
    assert schemas and not re.search("title|photos", "".join(schemas))


@pytest.mark.parametrize("name", ["review_sample", "search_rank_moves"])
def test_per_category_limits_apply_before_shuffle(name, scattered, data_dir, plan_of):
    assert re.search(
        r"row_number\(\), \d+, Partial", plan_of(job_named(name)(scattered, data_dir))
    )


def test_site_and_time_filters_are_pushed_down(spark, data_dir, plan_of):
    plan = plan_of(Tables(spark, data_dir, site="beta", as_of=at())["detail_responses"])
    assert "EqualTo(site,beta)" in plan and "LessThan(fetched_at" in plan


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))
