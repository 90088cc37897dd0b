"""Test that each stage's output feeds the next, using a synthetic corpus with one injected case per stage."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from corpus_pipeline import STAGES, run, strip_boilerplate
from shelfpress.session import run_concurrently
from shelfpress.workspace import stage
from tests.helpers import stop
from tests.llm.corpus import (
    Doc,
    documents,
    huge_text,
    make_edge_case_docs,
    generate_text,
    words,
)


def test_every_stage_takes_effect_and_preserves_columns(spark):
    rng = random.Random(13)
    clean_docs = [
        Doc(
            doc_id,
            f"Accept cookies\n{generate_text(rng, 80)}",
            source=f"site{doc_id % 9}",
        )
        for doc_id in range(90)
    ]
    respaced_text = clean_docs[0].text.split("\n")[1].replace(" ", "  ")
    injected_docs = [
        Doc(100, "12 + 34"),
        Doc(101, "Accept cookies"),
        Doc(102, respaced_text),
    ]
    docs_df = documents(spark, [*clean_docs, *injected_docs, *make_edge_case_docs()])
    columns, results = docs_df.columns, []
    for _, stage_fn in STAGES:
        assert docs_df.columns == columns
        docs_df = stage(stage_fn(spark, docs_df, "unused"))
        results.append(docs_df.collect())
    identified, stripped, deduplicated, mixed, _ = (
        Counter(row.doc_id for row in rows) for rows in results
    )

    assert 101 in identified and not {100, 9000, 9001, 9002} & identified.keys()
    assert all(row.lang == "aa" for row in results[0])
    assert identified - stripped == Counter([101]) and not any(
        "cookies" in row.text for row in results[1]
    )
    assert all(
        row.n_chars == len(row.text) for row in results[1] if row.doc_id in range(90)
    )
    assert stripped - deduplicated == Counter(
        [102, 9005]
    ) and deduplicated.keys() >= set(range(90))
    assert max(mixed[doc_id] for doc_id in range(90)) == 3 and all(
        row.position == "mine" for row in results[3]
    )
    assert sum(len(words(row.text)) for row in results[3]) <= sum(
        len(words(row.text)) for row in results[2]
    )
    assert Counter(row.doc_id for row in results[4] if row.start == 0) == mixed


def test_downstream_stages_handle_unfiltered_edge_case_rows(spark):
    edge_case_docs = [*make_edge_case_docs(), Doc(1, huge_text().replace("a", "e"))]
    docs_df = documents(spark, edge_case_docs)
    jobs = (
        lambda stage_fn=stage_fn: stage_fn(spark, docs_df, "unused").collect()
        for _, stage_fn in STAGES[1:]
    )
    stripped, deduplicated, mixed, pieces = run_concurrently(spark, *jobs)
    assert Counter(row[:5] for row in stripped) == Counter(edge_case_docs)
    non_blank_texts = {doc.text for doc in edge_case_docs if words(doc.text)}
    assert Counter(row.text for row in deduplicated) == Counter(
        [None, *non_blank_texts]
    )
    assert mixed and all(words(row.text) for row in mixed)
    assert Counter(row.doc_id for row in pieces if row.start == 0) == Counter(
        doc.doc_id for doc in edge_case_docs
    )


def test_empty_corpus_returns_no_pieces_and_restart_skips_completed_stages(
    spark, tmp_path, monkeypatch
):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert run(spark, str(tmp_path), tmp_path / "out").isEmpty()
    monkeypatch.setattr(
        "corpus_pipeline.STAGES",
        [*((name, stop) for name, _ in STAGES[:-1]), STAGES[-1]],
    )
    assert run(spark, str(tmp_path), tmp_path / "out").isEmpty()
    documents(spark, [Doc(1, "more")]).write.mode("append").parquet(
        str(tmp_path / "documents.parquet")
    )
    with pytest.raises(ValueError, match="another output folder"):
        run(spark, str(tmp_path), tmp_path / "out")


def test_keeps_one_copy_of_text_duplicated_across_sources(spark):
    text = generate_text(random.Random(14), 80)
    duplicates = [Doc(20 - i, text, source=f"site{i}") for i in range(10)]
    assert [
        row[:5]
        for row in strip_boilerplate(
            spark, documents(spark, duplicates), "unused"
        ).collect()
    ] == duplicates[-1:]
