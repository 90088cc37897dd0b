"""Test ranked search against exhaustive scoring on synthetic texts and postings lists."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfpress.llm import lexical_search, top_k
from shelfpress.llm.lexical_search import RankingConfig, build_index, rank_documents
from shelfpress.llm.queries import benchmark_matches
from shelfpress.llm.statements import BENCHMARK_MATCHES_SQL
from shelfpress.llm.top_k import Postings, top_k_documents
from tests.helpers import assert_same_rows, collect_rows
from tests.llm.corpus import (
    Doc,
    documents,
    create_df,
    huge_text,
    make_edge_case_docs,
    generate_text,
    get_sample_dir,
    read_sample_table,
    run_reference_sql,
    add_conflicting_columns,
)

ITEMS_SCHEMA = "item_id long, text string"


def test_top_k_pruning_matches_exhaustive_scoring():
    rng = np.random.default_rng(1)
    for _ in range(1500):
        n_documents, k, postings = int(rng.integers(1, 80)), int(rng.integers(1, 8)), []
        scores = np.zeros(n_documents, np.int64)
        for _ in range(rng.integers(0, 7)):
            doc_ids = np.unique(
                rng.integers(n_documents, size=rng.integers(1, 2 * n_documents))
            )
            # Use a narrow range of impact scores to produce many ties.
            weight = int(rng.integers(1, 4))
            impacts = rng.integers(0, 4, len(doc_ids))
            postings.append((weight, Postings(doc_ids, impacts)))
            scores[doc_ids] += weight * impacts
        n_short = rng.integers(len(postings) + 1)
        expected = [
            (doc_id, scores[doc_id])
            for doc_id in np.argsort(-scores, stable=True)[:k]
            if scores[doc_id]
        ]
        assert (
            top_k_documents(postings[:n_short], postings[n_short:], n_documents, k)
            == expected
        )


def test_long_postings_lists_are_not_fully_scanned(monkeypatch):
    calls = []
    original_take = top_k.PostingsCursor.take
    monkeypatch.setattr(
        top_k.PostingsCursor,
        "take",
        lambda cursor, target: calls.append(target) or original_take(cursor, target),
    )
    rare = Postings(np.arange(0, 10_000, 500), np.arange(1, 21))
    common = Postings(np.arange(10_000), np.ones(10_000, np.int64))
    assert top_k_documents([(10, rare)], [(1, common), (2, common)], 10_000, 2) == [
        (9500, 203),
        (9000, 193),
    ]
    assert len(calls) < 20


def test_job_matches_reference_sql(spark):
    expected = run_reference_sql(
        BENCHMARK_MATCHES_SQL,
        documents=read_sample_table("documents"),
        benchmark=read_sample_table("benchmark"),
    )
    result_df = benchmark_matches(spark, get_sample_dir())
    assert (
        result_df.schema.simpleString()
        == "struct<item_id:bigint,rank:int,doc_id:bigint,score:bigint>"
    )
    assert expected
    assert_same_rows(collect_rows(result_df), expected)


@pytest.mark.parametrize(
    "ranking",
    [
        RankingConfig(),
        RankingConfig(short_share=0, block_terms=40),
        RankingConfig(short_share=0.6),
    ],
)
def test_edge_case_ranking_is_independent_of_segments_and_blocks(spark, ranking):
    rng = random.Random(2)
    duplicate_text = generate_text(rng, 30)
    docs = [
        Doc(300 - i, duplicate_text if i % 3 else generate_text(rng, i))
        for i in range(150)
    ]
    docs_df = documents(
        spark,
        [
            *docs,
            Doc(None, duplicate_text),
            Doc(7, huge_text()),
            Doc(8, "x" * 50_000),
            *make_edge_case_docs(),
        ],
    )
    queries = [
        duplicate_text,
        None,
        "",
        "?!",
        "unseen",
        "KA ka,ka 12",
        "ÄRGER Ärger İ 😀 b",
        "x" * 50_000,
        generate_text(rng, 60),
    ]
    items_df = add_conflicting_columns(
        create_df(
            spark,
            [*enumerate(queries), (0, duplicate_text), (0, "to mi"), (None, "34 ra")],
            ITEMS_SCHEMA,
        )
    )
    expected = run_reference_sql(
        BENCHMARK_MATCHES_SQL, documents=docs_df.toArrow(), benchmark=items_df.toArrow()
    )
    assert {row["item_id"] for row in expected} == {0, 5, 6, 7, 8, None}
    assert_same_rows(
        collect_rows(
            rank_documents(
                build_index(docs_df, segment_bytes=6000), items_df, 10, ranking
            )
        ),
        expected,
    )


def test_frequent_term_postings_are_distributed_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    terms_df = create_df(
        session, [("common", 5000), ("rare", 1)], "term string, n_documents long"
    )
    postings_df = terms_df.withColumn("segment", F.expr("explode(sequence(1, 400))"))
    joined_df = lexical_search._join_query_terms(
        postings_df, terms_df.select("term")
    ).withColumn("task", F.spark_partition_id())
    common, rare = (
        joined_df.groupBy("term")
        .agg(F.count("*"), F.count_distinct("task"))
        .orderBy("term")
        .collect()
    )
    assert common[1] == rare[1] == 400 and common[2] > 3 and rare[2] == 1


def test_empty_index_or_query_set_returns_no_matches(spark):
    for docs, items in [
        ([], [(1, "ka")]),
        ([Doc(1, None), Doc(2, "...")], [(1, "ka")]),
        ([Doc(1, "ka")], []),
    ]:
        assert (
            rank_documents(
                build_index(documents(spark, docs)),
                create_df(spark, items, ITEMS_SCHEMA),
            ).collect()
            == []
        )
