"""Test source mixing against reference targets and check that every prefix of the mix is proportional."""

from __future__ import annotations

import random
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from shelfpress.llm.frames import document_key
from shelfpress.llm.mixing import mix_sources, assign_cyclic_weights, explode_mix
from shelfpress.llm.queries import source_mix
from shelfpress.workspace import stage
from tests.brute_force import grouped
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


def reference_allocation(sizes: Counter, weights: dict) -> dict:
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        targets = {
            source: (sizes.total() - sum(capped.values()))
            * uncapped[source]
            / sum(uncapped.values())
            for source in uncapped
        }
        if not (
            over_cap := {
                source: 3 * sizes[source]
                for source in uncapped
                if targets[source] > 3 * sizes[source]
            }
        ):
            return capped | targets
        capped |= over_cap


def test_every_prefix_is_proportional_regardless_of_partitioning(
    spark, scattered, monkeypatch
):
    rng = random.Random(3)
    counts = {"B": 3, "a": 600, "b": 60, "c": 50, "é": 200, None: 100}
    sources = [source for source, count in counts.items() for _ in range(count)]
    docs = [
        Doc(doc_id, generate_text(rng, rng.randint(1, 9)), source=source)
        for doc_id, source in enumerate(sources)
    ]
    sizes = Counter(doc.source for doc in docs for _ in words(doc.text))
    targets = reference_allocation(sizes, dict(zip(counts, [5, 2, 1] * 2)))
    weights_df = stage(assign_cyclic_weights(documents(spark, docs), [5, 2, 1]))
    rows = collect_rows(
        explode_mix(mix_sources(documents(spark, docs), weights_df)).orderBy("position")
    )

    assert {row["source"]: row["target"] for row in rows} == pytest.approx(targets)
    assert [row["position"] for row in rows] == [
        0,
        *accumulate(row["size"] for row in rows[:-1]),
    ]
    assert max(Counter(row["doc_id"] for row in rows).values()) == 3
    emitted = Counter()
    for row in rows:
        emitted[row["source"]] += row["size"]
        progress = emitted[row["source"]] / targets[row["source"]]
        for source, target in targets.items():
            assert (
                round(min(progress, 1) * target, 6) - 9
                <= emitted[source]
                <= round(progress * target, 6)
            )
    assert sizes.total() - 9 < emitted.total() <= sizes.total()

    monkeypatch.setattr("shelfpress.llm.frames.MAX_BROADCAST_ROWS", 0)
    weights_df = create_df(
        scattered, weights_df.collect(), "source string, weight double"
    )
    rerun_df = explode_mix(
        mix_sources(documents(scattered, reversed(docs)), weights_df)
    ).select("position", "doc_id")
    assert sorted(rerun_df.collect()) == [
        (row["position"], row["doc_id"]) for row in rows
    ]


def test_preserves_edge_case_rows(spark):
    docs = [*make_edge_case_docs(), Doc(1, huge_text())]
    weights_df = create_df(
        spark, [("news", 1.0), ("absent", 9.0)], "source string, weight double"
    )
    rows = collect_rows(mix_sources(documents(spark, docs), weights_df, share=5.0))
    expected = [
        (doc.doc_id, size := len(words(doc.text)), 3 * size * (doc.source == "news"))
        for doc in docs
    ]
    assert Counter(
        (row["doc_id"], row["size"], row["taken"]) for row in rows
    ) == Counter(expected)
    assert all(
        row["key"] == row["a.b"] == "mine"
        and bool(row["positions"]) == bool(row["taken"])
        for row in rows
    )


def test_schedule_matches_sequential_weighted_fair_queuing(spark):
    rng = random.Random(4)
    weights = {"a": 1.0, "b": 2.5, "c": 4.0}
    docs = [
        Doc(
            doc_id, generate_text(rng, rng.randint(1, 300)), source=rng.choice("aaabbc")
        )
        for doc_id in range(60)
    ]
    docs_df = documents(spark, docs)
    shuffle_keys = F.array(
        *(
            F.xxhash64(document_key("source"), F.lit(epoch), F.lit(0))
            for epoch in range(3)
        )
    )
    shuffle_keys = dict(docs_df.select("doc_id", shuffle_keys).collect())
    targets = reference_allocation(
        Counter(doc.source for doc in docs for _ in words(doc.text)), weights
    )
    shuffled = sorted(
        (epoch, shuffle_keys[doc.doc_id][epoch], doc)
        for doc in docs
        for epoch in range(3)
    )
    queues = {
        source: [
            (shuffle_key, doc)
            for _, shuffle_key, doc in shuffled
            if doc.source == source
        ]
        for source in weights
    }
    emitted, expected = Counter(), []

    def peek_candidate(source):
        shuffle_key, doc = queues[source][0]
        size = min(len(words(doc.text)), int(targets[source] - emitted[source]))
        return (emitted[source] + size) / targets[source], shuffle_key, size, doc

    while active_sources := [
        source for source in weights if targets[source] - emitted[source] >= 1
    ]:
        *_, size, doc = min(map(peek_candidate, active_sources))
        expected.append((emitted.total(), doc.doc_id, size))
        emitted[doc.source] += size
        del queues[doc.source][0]
    mixed_df = mix_sources(
        docs_df,
        create_df(spark, weights.items(), "source string, weight double"),
        cut_last=True,
    )
    assert (
        sorted(
            explode_mix(mixed_df).select("position", "doc_id", "turn_size").collect()
        )
        == expected
    )


def test_job_meets_target_for_every_source(spark):
    docs = read_sample_table("documents", "sf0.001").to_pylist()
    sizes = Counter(doc["source"] for doc in docs for _ in words(doc["text"]))
    targets = reference_allocation(
        sizes,
        {source: (5, 2, 1)[rank % 3] for rank, source in enumerate(sorted(sizes))},
    )
    rows = collect_rows(source_mix(spark, get_sample_dir("sf0.001")))
    assert list(rows[0])[:5] == ["doc_id", "size", "source_size", "target", "taken"]
    assert {row["doc_id"]: row["size"] for row in rows} == {
        doc["doc_id"]: len(words(doc["text"])) for doc in docs
    }
    for source, source_rows in grouped(rows, "source").items():
        assert all(
            row["source_size"] == sizes[source] and row["taken"] <= 3 * row["size"]
            for row in source_rows
        )
        assert source_rows[0]["target"] == pytest.approx(targets[source])
        assert sum(row["taken"] for row in source_rows) == pytest.approx(
            targets[source], abs=1
        )


def test_empty_input_returns_empty_mix(spark):
    docs_df = documents(spark, [])
    assert mix_sources(
        docs_df, assign_cyclic_weights(docs_df, [1]), cut_last=True
    ).isEmpty()
