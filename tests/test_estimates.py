"""Tests for approximate and ML jobs: compare estimates with exact values and evaluate models on held-out rows."""

from __future__ import annotations

import math
import re
from collections import Counter
from datetime import timedelta
from statistics import fmean

import pyarrow.parquet as pq
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import Observation
from pyspark.sql import functions as F

from shelfpress.operators.models import apply_labeller, fit_labeller
from shelfpress.plans.learn import (
    cluster_catalog_sections,
    detect_soft_error_pages,
    predict_colour_group,
    predict_namespace,
)
from shelfpress.plans.monitor import (
    PAYLOAD_SOURCES,
    approx_crawl_reach,
    approx_payload_quantiles,
)
from shelfpress.plans.quality import review_sample
from shelfpress.sources.tables import Tables
from tests.brute_force import grouped
from tests.helpers import assert_same_rows, collect_rows


def read(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


@pytest.mark.parametrize("job", [approx_crawl_reach])
def test_approx_reach_is_close_to_exact_distinct_counts(job, result_of, data_dir):
    pages = [
        page for page in read(data_dir, "captured_pages") if page["html"] is not None
    ]
    daily_pages = grouped(
        (page | {"day": page["fetched_at"].date()} for page in pages), "site", "day"
    )
    assert sorted((row["site"], row["day"]) for row in result_of(job)) == sorted(
        daily_pages
    )
    for row in result_of(job):
        for column, n_days in (("urls_day", 1), ("urls_week", 7)):
            window = [
                daily_pages[row["site"], row["day"] - timedelta(days_ago)]
                for days_ago in range(n_days)
            ]
            exact_count = len(
                {page["url"] for day_pages in window for page in day_pages}
            )
            assert row[column] == pytest.approx(exact_count, rel=0.05, abs=1)


@pytest.mark.parametrize("job", [approx_payload_quantiles])
def test_quantile_rank_error_is_within_half_a_percent(job, result_of, data_dir):
    sizes = {}
    for payload, (table, column) in PAYLOAD_SOURCES.items():
        for row in (row for row in read(data_dir, table) if row[column] is not None):
            size = len(
                row[column].encode() if isinstance(row[column], str) else row[column]
            )
            sizes.setdefault((payload, row["fetched_at"].date()), []).append(size)
    assert len(result_of(job)) == len(sizes)
    for row in result_of(job):
        group = sizes[row["payload"], row["day"]]
        assert (row["n_payloads"], row["max_bytes"]) == (len(group), max(group))
        for percentile in (50, 90, 99):
            estimate = row[f"p{percentile}_bytes"]
            assert estimate in group
            assert fmean(size < estimate for size in group) <= percentile / 100 + 0.005
            assert fmean(size <= estimate for size in group) >= percentile / 100 - 0.005


@pytest.mark.parametrize("job", [review_sample])
def test_sample_is_uniform_and_independent_of_partitioning(
    job, result_of, spark, data_dir, tmp_path
):
    categories = grouped(
        read(data_dir, "stored_products"), "site", "category", order=["item_pos"]
    )
    samples = grouped(result_of(job), "site", "category")
    relative_ranks = []
    for key, products in categories.items():
        items = [
            (product["item_pos"], product["article"], product["title"])
            for product in products
        ]
        ranks = {
            items.index((row["item_pos"], row["article"], row["title"]))
            for row in samples[key]
        }
        assert len(ranks) == len(samples[key]) == min(5, len(products))
        assert {(row["n_category"], row["weight"]) for row in samples[key]} == {
            (len(items), len(items) / len(ranks))
        }
        relative_ranks += [(rank + 0.5) / len(products) for rank in ranks]
    assert fmean(relative_ranks) == pytest.approx(
        0.5, abs=1.5 / math.sqrt(len(relative_ranks))
    )

    Tables(spark, data_dir)["stored_products"].repartition(5).write.parquet(
        str(tmp_path / "stored_products.parquet")
    )
    assert_same_rows(collect_rows(job(spark, str(tmp_path))), result_of(job))


@pytest.mark.parametrize(
    ("job", "table"),
    [(predict_colour_group, "stored_products"), (predict_namespace, "product_index")],
)
def test_predictions_beat_majority_class_baseline_on_held_out_rows(
    job, table, result_of, data_dir
):
    rows = result_of(job)
    splits = grouped(result_of(job), "split")
    label_counts = Counter(row["label"] for row in splits["train"])
    assert len(rows) == len(read(data_dir, table))
    assert all(
        row["predicted"] in label_counts and 0 <= row["confidence"] <= 1 for row in rows
    )
    assert {row["label"] for row in splits["unlabelled"]} == {None}
    assert {next(iter(row.values())) % 5 for row in splits["train"]} == {1, 2, 3, 4}
    baseline = fmean(
        row["label"] == label_counts.most_common(1)[0][0] for row in splits["test"]
    )
    assert (
        fmean(row["label"] == row["predicted"] for row in splits["test"])
        >= baseline + 0.2
    )


def test_saved_model_scores_new_text_and_is_not_trained_on_test_rows(
    spark, crawl, tmp_path
):
    # IDs start at a multiple of five, so the first row is the only test row.
    for position, colours in enumerate(["held out", " Red ", "red", "--"]):
        crawl.stored(
            "beta", "bags", position, "A1", title="Crimson tote", colours=colours
        )
    assert {
        row.predicted
        for row in predict_colour_group(spark, crawl.write(), tmp_path).collect()
    } == {"red"}
    assert spark.read.parquet(str(tmp_path / "accuracy")).collect() == [(1, 0.0)]
    scoring_df = spark.createDataFrame([(1, "crimson belt")], "id int, text string")
    assert (
        apply_labeller(spark.read.parquet(str(tmp_path / "model")), scoring_df)
        .first()
        .predicted
        == "red"
    )


def test_labeller_uses_rare_words_to_distinguish_hundreds_of_labels(spark):
    # Each of the 40,000 noise words occurs about twice as often as any word that predicts a label.
    noise_expr = "array_join(transform(sequence(0, 79), n -> concat('f', pmod(hash(id, n), 40000))), ' ')"
    text_expr = f"concat('w', id div 5, ' ', {noise_expr}) AS text"
    df = spark.range(4000).selectExpr("id", "string(id div 5) AS label", text_expr)
    model = fit_labeller(df.filter("id % 5 != 0"))
    predictions = apply_labeller(model, df.filter("id % 5 = 0")).collect()
    assert model.count() > 40_000 and len(predictions) == 800
    assert all(row.predicted == row.label for row in predictions)


def test_clustering_logs_when_max_iterations_is_reached(spark, data_dir, caplog):
    cluster_catalog_sections(spark, data_dir, max_iterations=1)
    assert "max_iterations=1 " in caplog.text


def test_detects_error_pages_in_held_out_rows(spark, data_dir, tmp_path):
    # A session that has observed a metric can no longer be serialized.
    spark.range(1).observe(Observation(), F.count("*")).collect()
    rows = collect_rows(detect_soft_error_pages(spark, data_dir, tmp_path))
    pages = {
        page["page_id"]: page["html"]
        for page in read(data_dir, "captured_pages")
        if page["html"] is not None
    }
    assert sorted(row["page_id"] for row in rows) == sorted(pages)
    held_out = grouped((row for row in rows if row["split"] == "test"), "label")
    recalls = [
        fmean((row["error_score"] >= 0.5) == label for row in held_out[label])
        for label in (True, False)
    ]
    assert fmean(recalls) >= 0.9
    assert len({(pages[row["page_id"]], row["error_score"]) for row in rows}) == len(
        set(pages.values())
    )

    suspects = [row for row in rows if row["error_score"] >= 0.5 and not row["label"]]
    assert suspects == [row for row in rows if row["suspect"]]
    assert pq.read_table(tmp_path / "refetch").num_rows == len(suspects)
    scoring_df = spark.createDataFrame(
        [(pages[suspects[0]["page_id"]],)], "html string"
    )
    rescored = PipelineModel.load(str(tmp_path / "model")).transform(scoring_df).first()
    assert rescored.probability[1] == pytest.approx(suspects[0]["error_score"])


def compute_centroid_similarities(word_sets: list[frozenset]) -> list[float]:
    centroid = Counter()
    for words in word_sets:
        centroid.update(dict.fromkeys(words, len(words) ** -0.5))
    norm = math.hypot(*centroid.values())
    return [
        sum(centroid[word] for word in words) / math.sqrt(len(words)) / norm
        for words in word_sets
    ]


@pytest.mark.parametrize("job", [cluster_catalog_sections])
def test_clusters_are_non_empty_and_beat_single_cluster_baseline(
    job, result_of, data_dir
):
    words = {
        row["row_id"]: frozenset(
            re.findall(
                r"[^\W_]+", f"{row['title'] or ''} {row['subtitle'] or ''}".lower()
            )
        )
        for row in read(data_dir, "stored_products")
    }
    rows = result_of(job)
    assert sorted((row["row_id"], row["n_words"]) for row in rows) == sorted(
        (key, len(words[key])) for key in words
    )
    assert all(
        (row["section"] is None) == (row["similarity"] is None) == (row["n_words"] == 0)
        for row in rows
    )
    assert len({(words[row["row_id"]], row["section"]) for row in rows}) == len(
        set(words.values())
    )

    rows_with_words = [row for row in rows if row["n_words"]]
    sections = grouped(rows_with_words, "section")
    assert (
        sorted(sections) == list(range(12))
        and max(map(len, sections.values())) <= len(rows_with_words) / 2
    )
    for members in sections.values():
        expected = compute_centroid_similarities(
            [words[row["row_id"]] for row in members]
        )
        assert [row["similarity"] for row in members] == pytest.approx(expected)
    assert fmean(row["similarity"] for row in rows_with_words) >= 1.3 * fmean(
        compute_centroid_similarities(list(filter(None, words.values())))
    )
