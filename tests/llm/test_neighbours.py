"""Test graph-based nearest neighbour search against brute-force search on synthetic vectors."""

from __future__ import annotations

import math

import numpy as np
import pytest

from shelfpress.llm import neighbours
from shelfpress.llm.neighbours import (
    NNDescentConfig,
    BeamSearchConfig,
    build_graph,
    search,
)
from shelfpress.llm.queries import nearest_embeddings
from shelfpress.workspace import Location
from tests.llm.corpus import (
    create_df,
    get_sample_dir,
    read_sample_table,
    add_conflicting_columns,
)

VECTORS_SCHEMA = "vec_id long, embedding array<float>"


def test_nn_descent_and_beam_search_reach_high_recall(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "_START_GROUP", 50)
    rng = np.random.default_rng(3)
    vectors = (rng.normal(size=(1500, 8)) * rng.uniform(0.7, 1.3, (1500, 1))).astype(
        np.float32
    )
    # A third of the rows share the same vector.
    vectors[::3] = vectors[0]
    vectors_df = create_df(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA)
    graph = build_graph(vectors_df, 10, NNDescentConfig(degree=16, block_nodes=300))
    actual = search(
        graph,
        vectors_df.filter("vec_id % 10 = 0"),
        10,
        BeamSearchConfig(beam=32, task_queries=100),
    ).collect()

    scores = vectors.astype(np.float64) @ vectors.T.astype(np.float64)
    np.fill_diagonal(scores, -np.inf)
    nearest = np.argsort(-scores.round(9), stable=True)[:, :10]
    expected = {
        (query, neighbour)
        for query in range(0, 1500, 10)
        for neighbour in nearest[query]
    }
    assert len(actual) == len(expected) and len(
        expected & {(row.query_id, row.vec_id) for row in actual}
    ) >= 0.95 * len(expected)
    assert [row.score for row in actual] == pytest.approx(
        [scores[row.query_id, row.vec_id] for row in actual], rel=1e-12
    )
    assert sorted(actual) == sorted(
        actual, key=lambda row: (row.query_id, -row.score, row.vec_id)
    )


def test_graph_with_hub_has_high_recall_and_is_independent_of_fan_in(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbours, "_START_GROUP", 40)
    vectors = np.random.default_rng(4).normal(size=(500, 6)).astype(np.float32)
    # Create a hub: half of all vectors point roughly in its direction, so it becomes their nearest neighbour.
    vectors[0] *= 50
    vectors_df = create_df(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA)
    direct_graph, tree_merged_graph = (
        build_graph(vectors_df, 5, NNDescentConfig(degree=10, block_nodes=60, fan_in=n))
        for n in (1024, 3)
    )
    edges = sorted(direct_graph.edges().collect())
    assert edges == sorted(tree_merged_graph.edges().collect())

    scores = vectors @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    expected = {
        (src, dst)
        for src, nearest in enumerate(np.argsort(-scores)[:, :10])
        for dst in nearest
    }
    ids = {row.node: row.ids[0] for row in direct_graph.nodes.collect()}
    actual = {(ids[edge.owner], ids[edge.node]) for edge in edges}
    assert len(actual) == len(expected) and len(actual & expected) >= 0.9 * len(
        expected
    )
    assert sum(dst == 0 for _, dst in actual) > len(vectors) / 3


def test_processing_blocks_in_waves_builds_same_graph(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "_START_GROUP", 40)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 2)
    vectors_df = create_df(
        spark,
        enumerate(np.random.default_rng(7).normal(size=(300, 6)).tolist()),
        VECTORS_SCHEMA,
    )
    config = NNDescentConfig(degree=6, max_passes=2, block_nodes=75)
    multi_wave_edges = sorted(build_graph(vectors_df, 5, config).edges().collect())
    monkeypatch.setattr(neighbours, "_MAX_WAVES", 1)
    assert len(multi_wave_edges) == 300 * 6 and multi_wave_edges == sorted(
        build_graph(vectors_df, 5, config).edges().collect()
    )


def test_search_cleans_up_intermediate_hops_and_is_independent_of_batching(
    spark, monkeypatch, tmp_path
):
    storage = Location(spark, str(tmp_path))
    monkeypatch.setattr("shelfpress.workspace.shared_folder", lambda _: storage)
    vectors_df = create_df(
        spark,
        enumerate(np.random.default_rng(8).normal(size=(600, 16)).tolist()),
        VECTORS_SCHEMA,
    )
    graph = build_graph(vectors_df, 5, NNDescentConfig(max_passes=0, block_nodes=300))
    initial_bytes = storage.n_bytes()
    unbatched_rows = sorted(
        search(graph, vectors_df, 5, BeamSearchConfig(beam=64)).collect()
    )
    # Only the queries and their final candidates remain in storage, at well under 400 bytes per query.
    # The beams from a single hop would exceed that limit.
    assert (
        len(unbatched_rows) == 600 * 5
        and 0 < storage.n_bytes() - initial_bytes < 600 * 400
    )
    assert (
        sorted(
            search(
                graph, vectors_df, 5, BeamSearchConfig(beam=64, block_links=500_000)
            ).collect()
        )
        == unbatched_rows
    )


def test_widens_beam_when_recall_is_too_low(spark, caplog):
    vectors = np.random.default_rng(5).normal(size=(400, 32)).astype(np.float32)
    # One vector with a huge norm must not cause the other dot products to underflow.
    vectors[-1] *= 1e30
    vectors_df = create_df(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA)
    graph = build_graph(
        vectors_df.filter("vec_id >= 50"), 4, NNDescentConfig(degree=12, max_passes=0)
    )
    with caplog.at_level("INFO", "shelfpress"):
        actual = search(
            graph,
            vectors_df.filter("vec_id < 50"),
            4,
            BeamSearchConfig(beam=5, min_recall=0.9),
        ).collect()
    expected = 50 + np.argsort(-vectors[:50] @ vectors[50:].T)[:, :4]
    assert "doubled" in caplog.text and actual[0].recall >= 0.9
    assert np.mean(
        [row.vec_id in expected[row.query_id] for row in actual]
    ) == pytest.approx(actual[0].recall, abs=0.04)


def test_falls_back_to_exact_search_when_max_beam_recall_is_too_low(spark):
    vectors = np.random.default_rng(6).normal(size=(400, 32)).astype(np.float32)
    vectors_df = create_df(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA)
    graph = build_graph(
        vectors_df.filter("vec_id >= 50"),
        4,
        NNDescentConfig(degree=1, max_passes=0, block_nodes=100),
    )
    actual = search(
        graph, vectors_df.filter("vec_id < 50"), 4, BeamSearchConfig(beam=5, max_beam=5)
    ).collect()
    assert [row.vec_id - 50 for row in sorted(actual)] == list(
        np.argsort(-vectors[:50] @ vectors[50:].T)[:, :4].flat
    )


def test_job_returns_neighbours_for_every_twentieth_embedding(spark):
    table = read_sample_table("embeddings")
    ids = table["vec_id"].to_numpy()
    vectors = np.array(table["embedding"].to_pylist())
    scores = vectors @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    nearest = {
        query: np.argsort(-scores[query])[:20]
        for query in np.flatnonzero(ids % 20 == 0)
    }
    expected = {
        (ids[query], ids[neighbour]): scores[query, neighbour]
        for query in nearest
        for neighbour in nearest[query]
    }
    result_df = nearest_embeddings(spark, get_sample_dir())
    assert result_df.dtypes[:4] == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    matches = [
        expected.get((row.query_id, row.vec_id)) == pytest.approx(row.score)
        for row in result_df.collect()
    ]
    assert len(matches) == len(expected) and np.mean(matches) >= 0.95


def test_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (3, [2.0, 5.0]),
        (2, [2.0, -1.0]),
        (2, [2.0, -1.0]),
        (1, [1.0, 0.0]),
        (4, [-3.0]),
    ]
    invalid_rows = [
        *enumerate(
            [None, [], [0.0, -0.0], [9.0, None], [9.0, math.nan], [math.inf]], 5
        ),
        (None, [9.0]),
    ]
    vectors_df = add_conflicting_columns(
        create_df(spark, valid_rows + invalid_rows, VECTORS_SCHEMA)
    )
    result_df = search(
        build_graph(vectors_df, 20), vectors_df.filter("vec_id = 0 OR vec_id > 4"), 20
    )
    assert sorted(result_df.drop("recall").collect()) == [
        (0, 1, 2, 2.0),
        (0, 2, 3, 2.0),
        (0, 3, 1, 1.0),
        (0, 4, 4, -3.0),
    ]


def test_empty_graph_returns_no_results(spark):
    graph = build_graph(create_df(spark, [], VECTORS_SCHEMA), 5)
    assert all(
        search(graph, create_df(spark, queries, VECTORS_SCHEMA), 5).isEmpty()
        for queries in ([], [(1, [1.0, 2.0])])
    )
