"""An exact self-join of 64-bit fingerprints by Hamming distance, using vantage-point trees (Yianilos, 1993).

Each node picks a vantage point and splits its points near the median distance to it. If the branches overlap by
``radius``, the triangle inequality guarantees that any two points within ``radius`` share a branch, so no other pairs
need to be compared.

Overlap would multiply the replication at every level. However, any pair within ``radius`` matches exactly on at least
one of ``radius + 1`` bit bands. The root therefore splits into one tree per band, whose nodes measure distance on that
band only and need no overlap. Each point is thus replicated ``radius + 1`` times regardless of the dataset size. Only a
node that is still oversized once its points match on the whole band uses overlapping branches, or splits into bands
again if that needs less replication.

The top of the tree is fitted on a bounded sample. A single pass routes every point to its shards, where tasks build the
remaining levels. The sample affects only shard balance, never which pairs are found.
"""

from __future__ import annotations

import math
from collections import deque
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfpress.llm.batches import lengths_to_offsets, share

MAX_SAMPLE = 1 << 19
_SAMPLE_PER_SHARD = 256
_MIN_SAMPLE_PER_SHARD = 8
_LEAF_POINTS = 192
# An overlapping split replicates less than a band split while the node is at most _OVERLAP_EXCESS times its size
# limit and each branch holds at most _OVERLAP_SHARE of the points.
_OVERLAP_EXCESS = 8
_OVERLAP_SHARE = 0.7


class Branch(NamedTuple):
    """The points whose distance to ``vantage`` on the ``measured`` bit mask is between ``nearest`` and ``farthest``.

    This subtree only has to find pairs that match on the ``agreed`` bit mask; other branches cover the rest.
    """

    agreed: int = 0
    vantage: int = 0
    measured: int = 0
    nearest: int = 0
    farthest: int = 64

    def distances(self, fingerprints: np.ndarray) -> np.ndarray:
        return np.bitwise_count((fingerprints ^ self.vantage) & self.measured)

    def holds(self, fingerprints: np.ndarray) -> np.ndarray:
        distances = self.distances(fingerprints)
        return (distances >= self.nearest) & (distances <= self.farthest)


def _split_by_bands(fingerprints: np.ndarray, agreed: int, radius: int) -> list[Branch]:
    """Distribute the varying bits over bands of similar selectivity. Return no branches if too few bits vary."""
    set_bit_counts = [
        int(np.count_nonzero(fingerprints & (1 << bit))) for bit in range(64)
    ]
    varying_bits = sorted(
        (min(n, len(fingerprints) - n), 1 << bit)
        for bit, n in enumerate(set_bit_counts)
        if 0 < n < len(fingerprints)
    )
    bands = [
        sum(mask for _, mask in varying_bits[offset :: radius + 1])
        for offset in range(radius + 1)
    ]
    return [Branch(agreed | band) for band in bands] if all(bands) else []


def _split_at_median(
    fingerprints: np.ndarray, base_branch: Branch, overlap: int
) -> list[Branch]:
    """Split near the median distance into an inner and an outer branch, or none if the points are too close."""
    cumulative_counts = np.bincount(base_branch.distances(fingerprints)).cumsum()
    boundary = min(
        int(cumulative_counts.searchsorted(len(fingerprints) / 2)) - overlap // 2,
        len(cumulative_counts) - overlap - 2,
    )
    return (
        [
            base_branch._replace(farthest=boundary + overlap),
            base_branch._replace(nearest=boundary + 1),
        ]
        if boundary >= 0
        else []
    )


def _split_node(
    fingerprints: np.ndarray,
    agreed: int,
    radius: int,
    limit: int,
    rng: np.random.Generator,
) -> list[Branch]:
    """Return a node's child branches, or none if it has at most ``limit`` points or cannot be split."""
    if len(fingerprints) <= limit:
        return []
    vantage = int(rng.choice(fingerprints))
    if disjoint_branches := _split_at_median(
        fingerprints, Branch(agreed, vantage, agreed), 0
    ):
        return disjoint_branches
    if len(fingerprints) <= _OVERLAP_EXCESS * limit:
        overlapping_branches = _split_at_median(
            fingerprints, Branch(agreed, vantage, agreed ^ (2**64 - 1)), radius
        )
        if overlapping_branches and all(
            branch.holds(fingerprints).mean() <= _OVERLAP_SHARE
            for branch in overlapping_branches
        ):
            return overlapping_branches
    return _split_by_bands(fingerprints, agreed, radius)


class ShardRoutingTree:
    """The top tree levels as a breadth-first node table. Each leaf is a shard of up to ``limit`` sample points."""

    def __init__(self, sample: np.ndarray, radius: int, limit: int):
        band_roots = _split_by_bands(sample, 0, radius)
        rng = np.random.default_rng(0)
        nodes = [Branch(), *band_roots]
        n_children = [len(band_roots)]
        queue = deque((root, sample) for root in band_roots)
        while queue:
            node, fingerprints = queue.popleft()
            branches = _split_node(fingerprints, node.agreed, radius, limit, rng)
            nodes += branches
            n_children.append(len(branches))
            queue += [
                (branch, fingerprints[branch.holds(fingerprints)])
                for branch in branches
            ]
        self._nodes = np.array(nodes, np.uint64)
        self._n_children = np.array(n_children)
        self._first_children = lengths_to_offsets(self._n_children) + 1

    def route(self, fingerprints: np.ndarray) -> Iterator[pa.RecordBatch]:
        """Yield batches with a row per ``fingerprint`` and matching shard ``node``, plus its ``agreed`` bit mask."""
        node_ids = np.zeros(len(fingerprints), np.int64)
        while len(node_ids):
            n_children = self._n_children[node_ids]
            columns = {
                "node": node_ids,
                "agreed": self._nodes[node_ids, 0],
                "fingerprint": fingerprints,
            }
            yield pa.record_batch(
                {
                    name: values[n_children == 0].view(np.int64)
                    for name, values in columns.items()
                }
            )
            parent_rows = np.repeat(np.arange(len(node_ids)), n_children)
            child_ids = (
                self._first_children[node_ids[parent_rows]]
                + np.arange(len(parent_rows))
                - lengths_to_offsets(n_children)[parent_rows]
            )
            in_branch = Branch(*self._nodes[child_ids].T).holds(
                fingerprints[parent_rows]
            )
            node_ids = child_ids[in_branch]
            fingerprints = fingerprints[parent_rows[in_branch]]


def shard_points(
    points: DataFrame, radius: int, shard_size: int, max_sample: int = MAX_SAMPLE
) -> DataFrame:
    """Assign fingerprints to shards using a ``ShardRoutingTree`` fitted on at most ``max_sample`` of them.

    ``points`` should be a materialized table of distinct ``fingerprint`` values. A shard has up to about ``shard_size``
    points, or more when there are too many shards for the sample to cover.
    """
    stride = max(
        shard_size // _SAMPLE_PER_SHARD, math.ceil(points.count() / max_sample), 1
    )
    sample_df = (
        points.select("fingerprint")
        .filter(F.xxhash64("fingerprint") % stride == 0)
        .limit(max_sample)
    )
    sample = np.sort(sample_df.toArrow()["fingerprint"].to_numpy()).view(np.uint64)
    tree = share(
        points.sparkSession,
        ShardRoutingTree(
            sample, radius, max(shard_size // stride, _MIN_SAMPLE_PER_SHARD)
        ),
    )

    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from tree.value.route(batch["fingerprint"].to_numpy().view(np.uint64))

    return points.select("fingerprint").mapInArrow(
        route_batches, "node long, agreed long, fingerprint long"
    )


def _iter_leaves(
    fingerprints: np.ndarray, agreed: int, radius: int
) -> Iterator[np.ndarray]:
    """Build a shard's tree and yield each leaf as an array of indices into ``fingerprints``."""
    stack = [(np.arange(len(fingerprints)), agreed)]
    rng = np.random.default_rng(0)
    while stack:
        indices, agreed = stack.pop()
        branches = _split_node(
            node_fingerprints := fingerprints[indices],
            agreed,
            radius,
            _LEAF_POINTS,
            rng,
        )
        stack += [
            (indices[branch.holds(node_fingerprints)], branch.agreed)
            for branch in branches
        ]
        if not branches:
            yield indices


def _find_roots(parents: np.ndarray, indices: np.ndarray) -> np.ndarray:
    roots = parents[indices]
    while not np.array_equal(ancestors := parents[roots], roots):
        parents[indices] = roots = ancestors
    return roots


def _union_sets(parents: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    while len(left):
        left = _find_roots(parents, left)
        right = _find_roots(parents, right)
        left, right = left[left != right], right[left != right]
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))


def find_near_duplicate_edges(
    points: DataFrame, radius: int, shard_size: int
) -> DataFrame:
    """Return ``src`` and ``dst`` edges with the same connected components as all pairs within ``radius``.

    Each task finds every such pair in its shard but emits at most one edge per point, linking it to the smallest
    fingerprint in its local component. A dense cluster of near-duplicates thus yields no more edges than points.
    """

    def find_shard_edges(shard: pa.Table) -> pa.Table:
        signed = np.sort(shard["fingerprint"].to_numpy())
        fingerprints = signed.view(np.uint64)
        parents = np.arange(len(signed))
        for leaf in _iter_leaves(
            fingerprints, shard["agreed"][0].as_py() % 2**64, radius
        ):
            for start in range(0, len(leaf), _LEAF_POINTS):
                rows = leaf[start : start + _LEAF_POINTS]
                columns = leaf[start:]
                matches = np.flatnonzero(
                    np.bitwise_count(fingerprints[rows, None] ^ fingerprints[columns])
                    <= radius
                )
                left, right = np.divmod(matches, len(columns))
                _union_sets(
                    parents, rows[left[left < right]], columns[right[left < right]]
                )
        roots = signed[_find_roots(parents, np.arange(len(signed)))]
        return pa.table({"src": roots[roots != signed], "dst": signed[roots != signed]})

    return (
        shard_points(points, radius, shard_size)
        .groupBy("node")
        .applyInArrow(find_shard_edges, "src long, dst long")
    )
