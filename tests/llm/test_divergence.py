"""Test the source audit against reference SQL that tokenizes every text, on sample and synthetic documents."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from shelfpress.llm import divergence, term_counts
from shelfpress.llm.divergence import TERM_PATTERN, audit_sources
from shelfpress.llm.queries import source_divergence
from shelfpress.llm.statements import SOURCE_DIVERGENCE_SQL
from shelfpress.llm.term_counts import count_chunks, count_terms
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
)

NUMERIC_LABELS_SCHEMA = "lang long, source long, text string"


@pytest.fixture
def small_batches(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    return session


def test_job_matches_reference_sql(spark):
    expected = run_reference_sql(
        SOURCE_DIVERGENCE_SQL, documents=read_sample_table("documents")
    )
    result_df = source_divergence(spark, get_sample_dir())
    assert [dtype for _, dtype in result_df.dtypes] == ["string"] * 4 + [
        "bigint",
        "int",
    ]
    assert {row["part"] for row in expected} == {"pair", "term"}
    assert_same_rows(collect_rows(result_df), expected)


def test_edge_case_rows_match_reference_with_small_slab_tile_and_block_sizes(
    small_batches, monkeypatch
):
    monkeypatch.setattr(term_counts, "_SLAB_BYTES", 2000)
    monkeypatch.setattr(divergence, "_TILE_SOURCES", 3)
    monkeypatch.setattr(divergence, "_BLOCK_TERMS", 30)
    rng = random.Random(3)
    sources = ["hot", "hot", "hot", "b", "é", "Z", "", None]
    languages = (
        [("aa", "aa")] * 150 + [("bb", None), ("bb", "")] * 25 + [("bb", "rare")] * 5
    )
    texts = [
        (generate_text(rng, 150, true_lang).replace("a ", "A,"), lang)
        for true_lang, lang in languages
    ]
    docs = [Doc(1, text, lang, rng.choice(sources)) for text, lang in texts]
    docs += [
        Doc(2, "12 !", source="wordless"),
        Doc(3, huge_text()),
        Doc(4, "ka-" * 9000),
        *make_edge_case_docs(),
    ]
    docs_df = documents(small_batches, docs)
    expected = run_reference_sql(SOURCE_DIVERGENCE_SQL, documents=docs_df.toArrow())
    assert {row["value"] for row in expected if row["lang"] == "rare"} == {0}
    assert max(row["rank"] for row in expected) == 50
    assert_same_rows(collect_rows(audit_sources(docs_df)), expected)


def test_document_frequency_counts_each_document_once_across_chunks(small_batches):
    rows = [
        (0, 1, "two, (two) TWO. Three"),
        (0, 1, "two-two three!"),
        (0, 2, "3three"),
        (9, 9, "two three"),
    ]
    counts_df = count_terms(
        create_df(small_batches, rows, NUMERIC_LABELS_SCHEMA),
        TERM_PATTERN,
        min_documents=3,
    )
    assert sorted(counts_df.collect()) == [(0, 1, 2, "three"), (0, 2, 1, "three")]


def test_document_numbering_is_independent_of_row_order_within_partition(spark):
    texts_df = create_df(
        spark,
        [(0, 0, text) for text in ("one", "two", "two", "three")],
        NUMERIC_LABELS_SCHEMA,
    ).coalesce(1)
    sorted_dfs = (
        texts_df.sortWithinPartitions("text", ascending=ascending)
        for ascending in (True, False)
    )
    asc_counts, desc_counts = (
        dict(count_chunks(df, 30).collect()) for df in sorted_dfs
    )
    assert asc_counts == desc_counts and len(asc_counts["two"]) == 2 * len(
        asc_counts["one"]
    )


def test_frequent_and_rare_chunks_have_same_aggregate_size(spark):
    texts_df = create_df(
        spark, [(0, 0, "the")] * 3000 + [(0, 0, "rare")], NUMERIC_LABELS_SCHEMA
    )
    assert len({len(row.tally) for row in count_chunks(texts_df, 30).collect()}) == 1


def test_smoothed_share_is_exact_when_intermediates_exceed_64_bits(spark):
    count, total = 10**13 + 7, 3 * 10**14 + 1
    totals_df = spark.range(1).select(
        F.lit(total).alias("total"), F.lit(11).alias("n_terms")
    )
    (share,) = totals_df.select(
        divergence._smoothed_share(F.lit(count), "total", 5)
    ).first()
    assert share == 1 + 10**9 * (count + 5) // (total + 55)


def test_empty_input_or_single_source_returns_no_findings(spark):
    for docs in ([], [Doc(None, None, None, None, None)]):
        assert audit_sources(documents(spark, docs)).collect() == []
