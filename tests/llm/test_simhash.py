"""Test SimHash near-duplicate groups against reference fingerprints and brute-force pairwise comparison."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from shelfpress.llm import vantage_tree
from shelfpress.llm.queries import simhash_components
from shelfpress.llm.simhash import keep_leaders, find_near_duplicate_groups, simhash
from shelfpress.llm.vantage_tree import find_near_duplicate_edges, shard_points
from shelfpress.workspace import stage
from tests.llm.corpus import (
    Doc,
    documents,
    create_df,
    huge_text,
    lower,
    make_edge_case_docs,
    generate_text,
    get_sample_dir,
    read_sample_table,
    words,
)


def reference_fingerprint(text: str | None) -> int:
    tokens = words(lower(text))
    shingles = [
        " ".join(tokens[start : start + 3])
        for start in range(max(len(tokens) - 2, bool(tokens)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(shingle_hash >> bit & 1 for shingle_hash in hashes) > len(hashes)
    )


def find_connected_components(points, edges) -> dict[int, frozenset]:
    components = {point: frozenset([point]) for point in points}
    for src, dst in edges:
        if dst not in components[src]:
            components |= dict.fromkeys(
                merged := components[src] | components[dst], merged
            )
    return components


def find_near_duplicate_pairs(points):
    return [
        pair
        for pair in combinations(points, 2)
        if ((pair[0] ^ pair[1]) % 2**64).bit_count() <= 2
    ]


def test_groups_and_representatives_match_brute_force(spark):
    rng, docs = random.Random(5), make_edge_case_docs()
    for start_id in range(0, 120, 20):
        tokens = generate_text(rng, 400).split()
        for i in range(start_id, start_id + 20):
            docs.append(
                Doc(i, " ".join(tokens).upper() if i % 7 == 0 else "\n".join(tokens))
            )
            tokens[rng.randrange(400)] = "changed"
    docs += [
        Doc(None, docs[-1].text),
        Doc(500, "two words"),
        Doc(501, "Two\twords"),
        Doc(502, "one"),
    ]
    fingerprints = [reference_fingerprint(doc.text) for doc in docs]
    components = find_connected_components(
        fingerprints, find_near_duplicate_pairs(set(fingerprints))
    )
    id_fingerprint_pairs = [
        (doc.doc_id, fingerprint)
        for doc, fingerprint in zip(docs, fingerprints)
        if doc.doc_id is not None
    ]
    member_ids = [
        [
            doc_id
            for doc_id, other in id_fingerprint_pairs
            if other in components[fingerprint]
        ]
        for fingerprint in fingerprints
    ]
    expected = [
        (doc.doc_id, fingerprint, min(ids, default=None))
        for doc, fingerprint, ids in zip(docs, fingerprints, member_ids)
    ]
    assert max(map(len, components.values())) > 3

    docs_df = documents(spark, docs)
    groups_df = stage(find_near_duplicate_groups(docs_df))
    actual = [
        (row.doc_id, row.fingerprint % 2**64, row.component_id)
        for row in groups_df.collect()
    ]
    assert Counter(actual) == Counter(expected)
    deduplicated = keep_leaders(docs_df, groups_df).collect()
    assert Counter(row.doc_id for row in deduplicated) == Counter(
        {
            components[fingerprint]: min_id for _, fingerprint, min_id in expected
        }.values()
    )
    assert list(deduplicated[0].asDict()) == docs_df.columns


def test_overlapping_shards_preserve_components_for_clusters_chains_and_noise(
    spark, monkeypatch
):
    monkeypatch.setattr("shelfpress.llm.vantage_tree._LEAF_POINTS", 16)
    rng = random.Random(6)
    points = [rng.getrandbits(64) for _ in range(500)]
    points += [
        point ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64)
        for point in points[:300]
    ]
    points += [points[0] ^ rng.getrandbits(12) for _ in range(300)] + [
        points[1] ^ 1 << bit for bit in range(64)
    ]
    signed = {
        point - (point >> 63 << 64)
        for point in [*points, *(4**step - 1 for step in range(33))]
    }
    points_df = stage(create_df(spark, zip(signed), "fingerprint long"))
    sizes = Counter(row.node for row in shard_points(points_df, 2, 400).collect())
    assert len(sizes) > 3 and max(sizes.values()) <= 400
    assert find_connected_components(
        signed, find_near_duplicate_edges(points_df, 2, 400).collect()
    ) == find_connected_components(signed, find_near_duplicate_pairs(signed))


def test_points_too_close_to_split_stay_in_one_shard(spark):
    points_df = stage(create_df(spark, zip(range(4)), "fingerprint long"))
    assert sorted(find_near_duplicate_edges(points_df, 2, shard_size=1).collect()) == [
        (0, 1),
        (0, 2),
        (0, 3),
    ]


def test_sharding_has_constant_replication_factor_and_no_join(spark):
    for n_points in (4000, 20_000, 100_000):
        points_df = spark.range(n_points).select(F.xxhash64("id").alias("fingerprint"))
        shards_df = shard_points(points_df, 2, shard_size=1000, max_sample=8000)
        sizes = [row["count"] for row in shards_df.groupBy("node").count().collect()]
        assert sum(sizes) == 3 * n_points and max(sizes) <= 1500
        assert "Join" not in shards_df._jdf.queryExecution().toString()


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_pairs_within_radius_share_a_leaf_in_skewed_band(radius, monkeypatch):
    monkeypatch.setattr(vantage_tree, "_LEAF_POINTS", 100)
    rng = np.random.default_rng(radius)
    band_mask = 2**21 - 1
    bit_flips = np.uint64(1) << rng.integers(21, 64, (4, 1500), np.uint64)
    random_points = rng.integers(2**43, size=350, dtype=np.uint64) << 21
    for points in (
        [random_points, random_points ^ np.bitwise_or.reduce(bit_flips[:radius, :350])],
        np.bitwise_xor.accumulate(bit_flips),
    ):
        fingerprints = np.unique(points)
        shares_leaf = np.zeros((len(fingerprints), len(fingerprints)), bool)
        for leaf in vantage_tree._iter_leaves(fingerprints, band_mask, radius):
            assert len(leaf) <= 100
            shares_leaf[np.ix_(leaf, leaf)] = True
        assert shares_leaf[
            np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= radius
        ].all()


def test_chunking_preserves_fingerprints(monkeypatch):
    assert int.from_bytes(
        simhash(huge_text().encode(), 3), "little"
    ) == reference_fingerprint(huge_text())
    monkeypatch.setattr("shelfpress.llm.simhash._SLAB_BYTES", 2)
    rng = random.Random(7)
    for text in (
        "".join(rng.choices("aB é\n ", k=rng.randrange(25))) for _ in range(2000)
    ):
        assert int.from_bytes(
            simhash(text.encode(), 3), "little"
        ) == reference_fingerprint(text), text


def test_job_matches_brute_force(spark):
    fingerprints = {
        row["doc_id"]: reference_fingerprint(row["text"])
        for row in read_sample_table("documents").to_pylist()
    }
    components = find_connected_components(
        fingerprints.values(), find_near_duplicate_pairs(set(fingerprints.values()))
    )
    expected = [
        (
            doc_id,
            f"{fingerprint:016x}",
            min(
                other_id
                for other_id in fingerprints
                if fingerprints[other_id] in components[fingerprint]
            ),
        )
        for doc_id, fingerprint in fingerprints.items()
    ]
    result_df = simhash_components(spark, get_sample_dir())
    assert result_df.columns == ["doc_id", "fingerprint", "component_id"] and sorted(
        result_df.collect()
    ) == sorted(expected)
