"""Test boilerplate removal against reference SQL that uses exact counts."""

from __future__ import annotations

import random

import pyarrow.parquet as pq
import pytest

from shelfpress.llm.line_dedup import remove_boilerplate, find_boilerplate_lines
from shelfpress.llm.queries import boilerplate_free_texts
from shelfpress.llm.statements import BOILERPLATE_FREE_TEXTS_SQL
from tests.helpers import assert_same_rows, collect_rows
from tests.llm.corpus import (
    Doc,
    documents,
    huge_text,
    make_edge_case_docs,
    generate_text,
    get_sample_dir,
    run_reference_sql,
)


@pytest.mark.parametrize("broadcast_rows", [0, 1000])
def test_removes_lines_by_distinct_site_count(scattered, broadcast_rows, monkeypatch):
    monkeypatch.setattr("shelfpress.llm.frames.MAX_BROADCAST_ROWS", broadcast_rows)
    rng, sites = random.Random(4), [*"abcdefg", None]
    docs = [
        Doc(i, f"Log in\n\n{generate_text(rng, 9)}\n Log in\r\n", source=site)
        for i, site in enumerate(sites)
    ]
    docs += [
        Doc(
            100 + i,
            "On seven sites\nOur own refrain" * (1 + i % 2),
            source=sites[i % 7],
        )
        for i in range(70)
    ]
    docs_df = documents(
        scattered,
        [
            *docs,
            *docs[:2],
            Doc(None, "Log in"),
            Doc(0, "Same id\nLog in"),
            *make_edge_case_docs(),
        ],
    )
    rows = collect_rows(remove_boilerplate(docs_df))
    actual = [
        {
            "doc_id": row["doc_id"],
            "text": row["text"],
            "n_removed": len(row["removed_lines"]),
        }
        for row in rows
    ]
    assert_same_rows(
        actual,
        run_reference_sql(
            BOILERPLATE_FREE_TEXTS_SQL, documents=docs_df.select(*Doc._fields).toArrow()
        ),
    )
    assert {tuple(row["removed_lines"]) for row in rows} == {(), (0,), (1,), (0, 3)}
    assert all(row["line"] == row["key"] == "mine" for row in rows)


def test_falls_back_to_exact_counts_when_sketch_is_inconclusive(spark):
    lines_df = spark.range(1, 400).selectExpr(
        "id AS line", "id AS key", "0 AS number", "explode(sequence(1, id)) AS site"
    )
    hashed_df = lines_df.selectExpr(
        "line", "key", "number", "xxhash64(line, site) AS site"
    )
    rows = find_boilerplate_lines(hashed_df, min_sites=100, precision=6).collect()
    assert sorted(row.line for row in rows) == list(range(100, 400))
    assert all(row.n_sites == row.line for row in rows if row.exact)
    assert any(row.n_sites != row.line for row in rows)


def test_job_matches_reference_sql(spark):
    expected = run_reference_sql(
        BOILERPLATE_FREE_TEXTS_SQL,
        documents=pq.read_table(f"{get_sample_dir()}/documents.parquet"),
    )
    assert any(row["n_removed"] for row in expected)
    assert_same_rows(
        collect_rows(boilerplate_free_texts(spark, get_sample_dir())), expected
    )


def test_removes_only_boilerplate_from_large_text_and_optionally_preserves_originals(
    spark,
):
    duplicate_docs = [
        Doc(i or None, "Copied\neverywhere", source=str(i)) for i in range(8)
    ]
    docs_df = documents(spark, [*duplicate_docs, Doc(9, f"{huge_text()}\neverywhere")])
    texts = dict(
        remove_boilerplate(docs_df, spare_originals=True)
        .select("doc_id", "text")
        .collect()
    )
    assert texts == dict.fromkeys([None, *range(2, 8)], "") | {
        1: "Copied\neverywhere",
        9: huge_text(),
    }


def test_empty_input_returns_no_rows(spark):
    assert remove_boilerplate(documents(spark, []), spare_originals=True).isEmpty()
