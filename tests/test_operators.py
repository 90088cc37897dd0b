"""Compare the generic operators with plain Python on random, skewed input spread across many partitions."""

from __future__ import annotations

import random
from collections import Counter
from fractions import Fraction
from itertools import accumulate, combinations, groupby, pairwise
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfpress import workspace
from shelfpress.operators import graph, lookup, similarity
from shelfpress.operators.chunks import assign_chunks
from shelfpress.operators.ordering import number_rows, number_runs
from shelfpress.operators.search import limit_matches, match_targets
from shelfpress.operators.similarity import fuzzy_join_texts, find_similar_word_sets
from shelfpress.settings import ChunkingConfig
from tests.brute_force import edit_distance


@pytest.fixture
def chance():
    return random.Random(11)


def test_salted_join_matches_left_join_spreads_hot_key_and_loads_each_key_once(
    scattered,
):
    df = scattered.range(3000).selectExpr(
        "id", "CASE WHEN id < 2000 THEN 0 WHEN id > 2010 THEN id % 50 END AS key"
    )
    lookup_df = scattered.range(-40, 40).selectExpr("id AS key", "id * 10 AS value")
    loaded_keys = []

    def record_loaded_keys(requested_df):
        loaded_keys.extend(row.key for row in requested_df.collect())
        return requested_df

    joined = lookup.salted_join(
        df, lookup_df, ["key"], spread_by=["id"], load=record_loaded_keys
    )
    assert Counter(joined.collect()) == Counter(
        df.join(lookup_df, "key", "left").collect()
    )
    assert sorted(loaded_keys) == list(range(40))
    hot_rows_per_task = (
        joined.withColumn("task", F.spark_partition_id())
        .filter("key = 0")
        .groupBy("task")
        .count()
    )
    assert max(row["count"] for row in hot_rows_per_task.collect()) < 1000


@pytest.mark.parametrize("max_hot_keys", [1, 5])
def test_salted_payload_join_matches_inner_join_regardless_of_hot_key_limit(
    scattered, max_hot_keys, monkeypatch
):
    monkeypatch.setattr(lookup, "HOT_ROWS", 100)
    monkeypatch.setattr(lookup, "MAX_HOT_KEYS", max_hot_keys)
    key = "CASE WHEN id < 2000 THEN 0 WHEN id < 2200 THEN 1 WHEN id < 2400 THEN 99 WHEN id > 2600 THEN id % 50 END"
    df = scattered.range(3000).selectExpr("id", f"{key} AS key")
    lookup_df = scattered.range(-40, 40).selectExpr("id AS key", "id * 10 AS value")
    joined = lookup.salted_payload_join(df, lookup_df, ["key"], spread_by=["id"])
    assert Counter(joined.collect()) == Counter(df.join(lookup_df, "key").collect())
    hot_rows_per_task = (
        joined.withColumn("task", F.spark_partition_id())
        .filter("key = 0")
        .groupBy("task")
        .count()
    )
    assert max(row["count"] for row in hot_rows_per_task.collect()) < 1000


def test_prefilter_drops_unrequested_rows_even_with_over_a_million_keys(scattered):
    assert (
        lookup.prefilter_captures(
            scattered.range(100), scattered.range(5), ["id"]
        ).count()
        == 5
    )
    filtered_df = lookup.prefilter_captures(
        scattered.range(-100_000, 100_000), scattered.range(2_000_000), ["id"]
    )
    n_requested, n_false_positives = filtered_df.agg(
        F.count_if(F.col("id") >= 0), F.count_if(F.col("id") < 0)
    ).first()
    assert n_requested == 100_000 and n_false_positives < 1000


def test_saturated_filter_has_bounded_size_and_no_false_negatives(
    scattered, monkeypatch
):
    monkeypatch.setattr(lookup, "FILTER_WORDS", 4)
    monkeypatch.setattr(F, "broadcast", Mock(wraps=F.broadcast))
    assert (
        lookup.prefilter_captures(
            scattered.range(5000), scattered.range(5000), ["id"]
        ).count()
        == 5000
    )
    assert F.broadcast.call_args.args[0].count() == 4


def test_row_and_run_numbers_continue_across_blocks(scattered, chance):
    states = [
        state
        for state in chance.choices([None, "a", "b"], k=60)
        for _ in range(chance.choice([1, 1, 2, 90]))
    ]
    rows = sorted(
        (chance.choice("hhhhhhxyz"), time * time, state)
        for time, state in enumerate(states)
    )
    df = scattered.createDataFrame(
        chance.sample(rows, len(rows)), "key string, time bigint, state string"
    )
    expected_ranks, expected_runs = [], []
    for group in (list(group) for _, group in groupby(rows, key=lambda row: row[0])):
        expected_ranks += [(*row, rank, len(group)) for rank, row in enumerate(group)]
        run_numbers = accumulate(
            (previous[2] != current[2] for previous, current in pairwise(group)),
            initial=1,
        )
        expected_runs += [
            (*row, run_number) for row, run_number in zip(group, run_numbers)
        ]
    assert sorted(number_rows(df, ["key"], ["time"]).collect()) == expected_ranks
    assert (
        sorted(number_runs(df, ["key"], ["time"], ["state"]).collect()) == expected_runs
    )


@pytest.mark.parametrize("max_rows", [None, 4])
def test_chunks_are_balanced_for_every_category_size(scattered, max_rows):
    categories = scattered.range(1, 200).selectExpr("'shop' AS site", "id AS category")
    products = categories.withColumn(
        "item_pos", F.explode(F.expr("sequence(-5000, category * 100 - 5100, 100)"))
    )
    expected = []
    for n in range(1, 200):
        chunks = np.array_split(
            range(n), max(7 if n <= 150 else 20, -(-n // (max_rows or n)))
        )
        expected += [
            (chunk_id, pos, len(chunk))
            for chunk_id, chunk in enumerate(chunks)
            for pos in range(len(chunk))
        ]
    chunked = assign_chunks(products, ChunkingConfig(max_rows=max_rows)).orderBy(
        "category", "item_pos"
    )
    assert chunked.select("chunk", "chunk_pos", "n_records").collect() == expected


@pytest.mark.parametrize(("max_blocks", "sampled"), [(199, True), (200, False)])
def test_sparse_positions_are_sampled_only_above_max_blocks(
    scattered, max_blocks, sampled, monkeypatch
):
    monkeypatch.setattr("shelfpress.operators.chunks.MAX_BLOCKS", max_blocks)
    number_rows_spy = Mock(wraps=number_rows)
    monkeypatch.setattr("shelfpress.operators.chunks.number_rows", number_rows_spy)
    products = scattered.range(-100, 100).selectExpr(
        "'shop' AS site", "'bags' AS category", "id << 56 AS item_pos"
    )
    chunked = assign_chunks(products).orderBy("item_pos")
    assert chunked.select("chunk", "chunk_pos").collect() == [
        divmod(rank, 10) for rank in range(200)
    ]
    assert (number_rows_spy.call_args.args[-1] is None) == sampled


def test_chunking_scans_input_once_to_count_and_once_to_rank(scattered):
    n_read = scattered.sparkContext.accumulator(0)

    def count_rows(batches):
        return (n_read.add(len(batch)) or batch for batch in batches)

    products = scattered.range(50).selectExpr(
        "'shop' AS site", "'bags' AS category", "id * 100 AS item_pos"
    )
    assert (
        len(assign_chunks(products.mapInArrow(count_rows, products.schema)).collect())
        == 50
    )
    assert n_read.value == 2 * 50


def test_chunking_keeps_duplicate_positions_and_drops_null_keys(scattered):
    rows = [
        ("shop", "bags", position) for position in (0, 0, 1, 2, 3, 2000, 5000, None)
    ]
    schema = "site string, category string, item_pos bigint"
    products = scattered.createDataFrame(
        [*rows, (None, "bags", 0), ("shop", None, 0)], schema
    )
    chunked = sorted(
        assign_chunks(products).select("item_pos", "chunk", "chunk_pos").collect()
    )
    # The row with a null position is dropped but still ranks first in its category.
    assert chunked == [
        (0, 0, 1),
        (0, 1, 0),
        (1, 2, 0),
        (2, 3, 0),
        (3, 4, 0),
        (2000, 5, 0),
        (5000, 6, 0),
    ]
    assert assign_chunks(products.limit(0)).isEmpty()


@pytest.mark.parametrize("threshold", [Fraction(4, 5), Fraction(2, 3)])
def test_similar_word_sets_match_brute_force_jaccard(scattered, chance, threshold):
    sets = set()
    for size in (*range(1, 24), 60, 66, 80):
        pool = chance.sample(range(120), size + size // 4 + 1)
        sets |= {
            frozenset(chance.sample(pool, chance.randint(size, len(pool))))
            for _ in range(12)
        }
    sets = dict(enumerate([*sets, *list(sets)[:20]]))
    rows = [
        (set_id, set_id % 9, list(map(str, words))) for set_id, words in sets.items()
    ]
    df = scattered.createDataFrame(rows, ["set_id", "owner", "words"])
    pairs = [(a, b) for a, b in combinations(sets, 2) if a % 9 != b % 9]
    jaccard = {
        (a, b): Fraction(len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in pairs
    }
    actual = sorted(
        (min(a, b), max(a, b), score)
        for a, b, score in find_similar_word_sets(df, threshold).collect()
    )
    assert actual == [
        (*pair, float(score)) for pair, score in jaccard.items() if score >= threshold
    ]


@pytest.mark.parametrize("crowd", [similarity.CROWD, 4])
def test_fuzzy_join_matches_brute_force_edit_distance(
    scattered, chance, crowd, monkeypatch
):
    monkeypatch.setattr(similarity, "CROWD", crowd)

    def apply_random_edits(text):
        for _ in range(chance.randint(0, 3)):
            offset = chance.randint(0, len(text))
            text = (
                text[:offset]
                + chance.choice(["", "A", "я", "😀"])
                + text[offset + chance.randint(0, 1) :]
            )
        return text

    corpus = {
        "".join(chance.choices("abя😀", k=length))
        for length in (*range(30), 200)
        for _ in range(3)
    }
    corpus |= {
        f"one template for {''.join(chance.choices('abc', k=5))} and all others"
        for _ in range(30)
    }
    queries = {apply_random_edits(text) for text in sorted(corpus) for _ in range(12)}
    left = scattered.createDataFrame(zip(queries), ["a"])
    right = scattered.createDataFrame(zip(corpus), ["b"])
    distances = {
        (a, b): edit_distance(a.lower(), b, 2) for a in queries for b in corpus
    }
    actual = (
        fuzzy_join_texts(left, "a", right, "b").select("a", "b", "distance").collect()
    )
    assert sorted(actual) == sorted(
        (*pair, distance) for pair, distance in distances.items() if distance <= 2
    )


def test_connected_components_of_long_chain_star_and_pair(scattered, chance):
    chain = chance.sample(range(300), 300)
    edges = [
        *pairwise(chain),
        *((1000, leaf) for leaf in range(1001, 1200)),
        (2000, 2001),
        (2001, 2000),
        (2000, 2000),
    ]
    labelled = graph.connected_components(
        scattered.createDataFrame(edges, ["src", "dst"])
    )
    components = (
        labelled.groupBy("component")
        .agg(F.sort_array(F.collect_list("node")))
        .collect()
    )
    assert sorted(nodes for _, nodes in components) == [
        list(range(300)),
        list(range(1000, 1200)),
        [2000, 2001],
    ]


def test_follow_chains_stops_at_terminal_node_or_cycle(scattered):
    edges = scattered.createDataFrame(
        [*pairwise(range(70)), (69, 40), (100, 100), (200, 201)], ["src", "dst"]
    )
    starts = scattered.createDataFrame(
        [(0,), (0,), (60,), (100,), (200,), (300,)], ["start"]
    )
    paths = {
        0: range(70),
        60: [*range(60, 70), *range(40, 60)],
        100: [100],
        200: [200, 201],
        300: [300],
    }
    expected = [
        (start, node, distance)
        for start, path in paths.items()
        for distance, node in enumerate(path)
    ]
    assert (
        graph.follow_chains(starts, edges).orderBy("start", "distance").collect()
        == expected
    )


def test_depths_in_long_chains_are_exact_and_converge_in_few_iterations(
    scattered, chance, monkeypatch
):
    directed = range(300)
    undirected = range(1000, 1200)
    edges = [
        *pairwise(directed),
        *pairwise(undirected),
        *pairwise(reversed(undirected)),
        (1199, 250),
        (40, 1150),
    ]
    edges += [(node, 2000 + chance.randrange(20)) for node in (*directed, *undirected)]
    expected = {}
    queue = [(0, "a", 0), (1000, "b", 0)]
    for node, root, depth in queue:
        if node not in expected:
            expected[node] = (node, root, depth)
            queue += [(dst, root, depth + 1) for src, dst in edges if src == node]

    monkeypatch.setattr(
        workspace, "scratch_folder", Mock(wraps=workspace.scratch_folder)
    )
    roots = scattered.createDataFrame([(0, "a"), (1000, "b")], ["node", "root"])
    actual = graph.find_nearest_roots(
        roots, scattered.createDataFrame(edges, ["src", "dst"]), levels=2
    )
    assert sorted(actual.collect()) == sorted(expected.values())
    # Each iteration stages two tables. Plain breadth-first search would take 250 iterations on this graph.
    assert 0 < workspace.scratch_folder.call_count < 2 * 20


@pytest.mark.parametrize("hit_limit", [1000, 1001])
def test_applies_hit_limit_at_and_above_default(scattered, hit_limit):
    columns = (
        "'beta' site",
        "'bags' category",
        f"{hit_limit} hit_limit",
        "id record_id",
        "id % 2 sort_rank",
    )
    matches = scattered.range(1500).selectExpr(*columns)
    hits = limit_matches(matches, targets=matches.limit(1)).select(
        "item_pos", "record_id"
    )
    assert (
        sorted(hits.collect())
        == list(enumerate([*range(0, 1500, 2), *range(1, 1500, 2)]))[:hit_limit]
    )


def test_targets_sharing_a_namespace_join_only_its_top_ranked_records(scattered):
    columns = (
        "id record_id",
        "-id sort_rank",
        "array(string(id % 2)) namespaces",
        "named_struct('group', '') color",
    )
    index = scattered.range(5000).selectExpr("'beta' site", "'PRODUCT' type", *columns)
    target_columns = (
        "string(id) category",
        "array('0', '1') namespaces",
        "1000 hit_limit",
    )
    targets = scattered.range(3).selectExpr(
        "'beta' site", "'json' kind", *target_columns
    )
    matches = match_targets(index, targets, only_hits=True)
    assert matches.count() == 3 * 2 * 1000
    hits = limit_matches(matches, targets).select("item_pos", "record_id").collect()
    assert Counter(hits) == Counter([*enumerate(range(4999, 3999, -1))] * 3)
