"""Test quality counts against a pure Python reference and robust estimates against injected outliers.

The low-quality documents are synthetic.
"""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from shelfpress.llm.quality import BASE_COLUMNS, evaluate_quality
from shelfpress.llm.queries import quality_verdicts
from shelfpress.llm.robust_covariance import fit_robust_covariance
from tests.helpers import collect_rows
from tests.llm.corpus import (
    Doc,
    documents,
    create_df,
    huge_text,
    make_edge_case_docs,
    generate_text,
    get_sample_dir,
    read_sample_table,
    words,
)


def plain_counts(doc: Doc) -> tuple:
    doc_words = words(doc.text)
    lines = [line for line in (doc.text or "").split("\n") if words(line)]
    trigrams = list(zip(doc_words, doc_words[1:], doc_words[2:]))
    counts = Counter(trigrams)
    n_repeated = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols, failed = sum(map("".join(doc_words).count, "#*$%&|<>")), len(
        doc_words
    ) < 50 or 2 * n_repeated > len(doc_words)
    return (
        doc.doc_id,
        len(doc_words),
        len("".join(doc_words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def test_centre_and_covariance_are_robust_to_25_percent_outliers(spark):
    rng = np.random.default_rng(4)
    covariance = np.array([[900.0, 500.0], [500.0, 400.0]])
    inliers = rng.multivariate_normal([0, 0], covariance, 6000)
    points_by_group = {
        "clean": inliers,
        "dirty": np.vstack([inliers, rng.normal([60, -60], 3, (2000, 2))]),
        "flat": inliers * 0,
    }
    rows = [
        (group, key, x)
        for group, points in points_by_group.items()
        for key, x in enumerate(points.tolist())
    ]
    fitted = fit_robust_covariance(
        create_df(spark, rows, "group string, key long, x array<double>"), 2, 0.7
    ).collect()
    actual = {
        row.group: np.linalg.inv(np.reshape(row.precision, (2, 2))) for row in fitted
    }
    assert all(row.centre == pytest.approx([0, 0], abs=2) for row in fitted)
    assert actual["clean"] == pytest.approx(covariance, rel=0.15) and actual[
        "flat"
    ] == pytest.approx(np.eye(2))
    assert actual["dirty"] / actual["dirty"][0, 0] == pytest.approx(
        covariance / 900, rel=0.1
    )


def test_fit_matches_minimum_covariance_determinant_subset(spark):
    rng = np.random.default_rng(5)
    points = np.vstack(
        [rng.normal(0, 20, (12, 2)), rng.normal([300, -200], 60, (4, 2))]
    )
    mcd_subset = np.array(
        min(
            combinations(points, 12),
            key=lambda subset: np.linalg.det(np.cov(subset, rowvar=False)),
        )
    )
    rows = [("all", key, x) for key, x in enumerate(points.tolist())]
    (fitted,) = fit_robust_covariance(
        create_df(spark, rows, "group string, key long, x array<double>"), 2, 0.75
    ).collect()
    scales = (np.linalg.inv(np.reshape(fitted.precision, (2, 2))) - np.eye(2)) / np.cov(
        mcd_subset, rowvar=False
    )
    assert fitted.centre == pytest.approx(
        mcd_subset.mean(axis=0)
    ) and scales == pytest.approx(scales[0, 0])


def test_job_matches_reference_counts_and_labels(spark):
    actual = (
        quality_verdicts(spark, get_sample_dir())
        .select("doc_id", *BASE_COLUMNS, "base_failed", "kept")
        .collect()
    )
    docs = [Doc(**row) for row in read_sample_table("documents").to_pylist()]
    assert Counter(row[:-1] for row in actual) == Counter(map(plain_counts, docs))
    labels = {
        row["doc_id"]: row["quality"] for row in read_sample_table("labels").to_pylist()
    }
    scored_rows = [
        row for row in actual if row.doc_id in labels and not row.base_failed
    ]
    assert np.mean([row.kept == labels[row.doc_id] for row in scored_rows]) >= 0.98


def test_counts_are_exact_and_outliers_are_detected_per_group(spark):
    rng = random.Random(12)

    def generate_pipe_delimited_text() -> str:
        return generate_text(rng, 80).replace(" ", " | ")

    docs = [
        Doc(doc_id, generate_text(rng, rng.randint(50, 300))) for doc_id in range(100)
    ]
    docs += [
        Doc(doc_id, generate_pipe_delimited_text(), source="tables")
        for doc_id in range(100, 160)
    ]
    low_quality_docs = [
        Doc(
            200 + i,
            generate_pipe_delimited_text() if i % 2 else generate_text(rng, 80).upper(),
        )
        for i in range(20)
    ]
    borderline_docs = [
        Doc(300 + extra, "a b c " * 10 + " ".join(map(str, range(29 + extra))), "cc")
        for extra in (0, 1)
    ]
    # A language with only ten documents is scored against the whole corpus, where pipes are common but uppercase is not.
    docs += [Doc(500 + i, generate_text(rng, 90), "rare") for i in range(9)]
    docs += [Doc(509, generate_text(rng, 90).upper(), "rare"), Doc(600, huge_text())]
    docs += [
        *low_quality_docs,
        *borderline_docs,
        Doc(400, "#x\n#x\n \n \n#x\r\na a a a"),
        *make_edge_case_docs(),
    ]
    rows = collect_rows(evaluate_quality(documents(spark, docs)))

    actual = [
        (row["doc_id"], *map(row.get, BASE_COLUMNS), row["base_failed"]) for row in rows
    ]
    assert Counter(actual) == Counter(map(plain_counts, docs))
    outlier_ids = {*range(200, 220), 301, 509}
    assert not [
        row
        for row in rows
        if row["kept"] == (row["base_failed"] or row["doc_id"] in outlier_ids)
    ]
    assert sum(not row["kept"] and not row["base_failed"] for row in rows) > 15
    assert all((row["distance"] is None) == row["base_failed"] for row in rows)
    assert all(row["group"] == "mine" for row in rows)


def test_empty_input_returns_no_verdicts(spark):
    assert evaluate_quality(documents(spark, [])).isEmpty()
