"""Graph algorithms implemented as iterative joins. ``edges`` always has the columns ``src`` and ``dst``.

Every iteration is checkpointed to shared storage, so losing an executor recomputes at most one iteration.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfpress.operators.lookup import salted_join
from shelfpress.session import get_shuffle_partitions
from shelfpress.workspace import IterationCheckpoints, materialize, stage

_MAX_IN_DEGREE = 4
_MAX_SHORTCUT_LENGTH = 1 << 24


def follow_chains(start_nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return every ``node`` on the path from each ``start``, with its ``distance``, until the path ends or cycles.

    Each node must have at most one outgoing edge. Pointer jumping doubles the stride on every iteration, so a
    path of a million pages takes twenty iterations.
    """
    reached = start_nodes.select(
        "start", F.col("start").alias("node"), F.lit(0).alias("distance")
    )
    jumps = edges
    stride = 1
    reached_checkpoints = IterationCheckpoints()
    jump_checkpoints = IterationCheckpoints()
    while True:
        joined = salted_join(
            reached,
            jumps.toDF("node", "dst"),
            ["node"],
            spread_by=["start"],
            how="inner",
        )
        extended = joined.select("start", "dst", F.col("distance") + stride)
        min_distances = (
            reached.union(extended)
            .groupBy("start", "node")
            .agg(F.min("distance").alias("distance"))
        )
        reached = reached_checkpoints.replace_all(min_distances)
        stride *= 2
        if reached.filter(F.col("distance") == stride - 1).isEmpty():
            return reached
        doubled = salted_join(
            jumps.toDF("src", "via"),
            jumps.toDF("via", "dst"),
            ["via"],
            spread_by=["src"],
            how="inner",
        )
        jumps = jump_checkpoints.replace_all(doubled.select("src", "dst"))


def find_nearest_roots(
    roots: DataFrame, edges: DataFrame, levels: int = 16
) -> DataFrame:
    """Return each reachable ``node`` with its nearest ``root`` and its ``depth``. Ties go to the smallest root.

    ``roots`` has the columns ``node`` and ``root``. The first ``levels`` levels use breadth-first search, writing
    only the frontier. Deeper nodes usually form long chains of pages, which ``_propagate_labels`` traverses faster.
    """
    visited = frontier = stage(roots.select("node", "root", F.lit(0).alias("depth")))
    for depth in range(1, levels + 1):
        neighbours = frontier.join(edges, F.col("node") == F.col("src"))
        nearest = neighbours.groupBy(F.col("dst").alias("node")).agg(
            F.min("root").alias("root")
        )
        frontier = stage(
            nearest.join(visited, "node", "left_anti").withColumn("depth", F.lit(depth))
        )
        if frontier.isEmpty():
            return visited
        visited = visited.union(frontier)
    remaining_edges = edges.join(visited, F.col("dst") == F.col("node"), "left_anti")
    return visited.union(
        _propagate_labels(frontier, remaining_edges).filter(F.col("depth") > levels)
    )


def _propagate_labels(labels: DataFrame, edges: DataFrame) -> DataFrame:
    """Propagate the best ``root`` and ``depth`` for each ``node`` along the edges until convergence.

    Each iteration also adds shortcut edges of twice the previous length between nodes with low in-degree. These
    only reduce the iteration count: the result is exact because the original edges are always relaxed as well.
    """
    paths = shortcuts = stage(edges.select("src", "dst", F.lit(1).alias("length")))
    checkpoints = IterationCheckpoints()
    min_label = F.min(F.struct("depth", "root", "improved")).alias("best")
    while True:
        candidates = labels.join(paths, F.col("node") == F.col("src"))
        candidates = candidates.select(
            "dst", "root", F.col("depth") + F.col("length"), F.lit(True)
        )
        labels_by_node = (
            labels.withColumn("improved", F.lit(False))
            .union(candidates)
            .groupBy("node")
        )
        best_labels = checkpoints.replace_all(
            labels_by_node.agg(min_label).select("node", "best.*")
        )
        labels = best_labels.select("node", "root", "depth")
        if best_labels.filter("improved").isEmpty():
            return labels
        if not shortcuts.isEmpty():
            shortcuts = stage(_double_paths(shortcuts))
            paths = paths.union(shortcuts)


def _double_paths(paths: DataFrame) -> DataFrame:
    low_degree_nodes = (
        paths.groupBy("dst")
        .count()
        .filter(F.col("count") <= _MAX_IN_DEGREE)
        .select("dst")
    )
    segments = salted_join(
        paths, low_degree_nodes, ["dst"], spread_by=["src"], how="inner"
    ).select("src", "dst", "length")
    joined = segments.toDF("src", "via", "first").join(
        segments.toDF("via", "dst", "second"), "via"
    )
    length = F.col("first") + F.col("second")
    shortcuts = joined.filter(
        (F.col("src") != F.col("dst")) & (length <= _MAX_SHORTCUT_LENGTH)
    )
    return shortcuts.groupBy("src", "dst").agg(F.min(length).alias("length"))


def _deduplicate_edges(pairs: DataFrame) -> DataFrame:
    """Convert (lower, higher) node pairs to edges, dropping self-loops and duplicates."""
    return stage(
        pairs.toDF("src", "dst").filter(F.col("src") != F.col("dst")).distinct()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` that has an edge with a ``component`` id, which is one of that component's node ids.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): every node merges into the neighbour with the
    smallest hash. The graph shrinks by a constant factor per iteration, so even a long chain converges quickly.
    """
    endpoints, mappings = F.array("src", "dst"), []
    edges = _deduplicate_edges(
        edges.select(F.least("src", "dst"), F.greatest("src", "dst"))
    )
    while not mappings or not edges.isEmpty():
        incident_edges = edges.withColumn("node", F.explode(endpoints))
        # The first iteration compares raw ids, which collapses any star centred on its smallest node.
        representative = (
            F.min_by("near", F.xxhash64("near", F.lit(len(mappings))))
            if mappings
            else F.min("near")
        )
        neighbourhoods = incident_edges.withColumn(
            "near", F.explode(endpoints)
        ).groupBy("node")
        mappings.append(stage(neighbourhoods.agg(representative.alias("component"))))
        contracted = salted_join(
            incident_edges, mappings[-1], ["node"], spread_by=["src", "dst"]
        ).groupBy("src", "dst")
        edges = _deduplicate_edges(
            contracted.agg(F.min("component"), F.max("component")).drop("src", "dst")
        )

    def compose_mappings(later: DataFrame, earlier: DataFrame) -> DataFrame:
        joined = salted_join(
            earlier, later.toDF("component", "final"), ["component"], spread_by=["node"]
        )
        return joined.select(
            "node", F.coalesce("final", "component").alias("component")
        )

    return reduce(compose_mappings, reversed(mappings))


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node``. ``edges`` must not contain duplicates.

    Dangling nodes distribute their score evenly over all nodes, so scores always sum to 1. Adjacency lists are
    partitioned once and cached, so only scores are shuffled. Each list comes from one page, which bounds its size.
    """
    adjacency_lists = edges.groupBy(F.col("src").alias("node")).agg(
        F.collect_list("dst").alias("targets")
    )
    links = stage(nodes.select("node").join(adjacency_lists, "node", "left"))
    n_nodes = max(links.count(), 1)
    links = links.repartition(
        get_shuffle_partitions(nodes.sparkSession), "node"
    ).persist()

    def make_message(dst: Column, contribution: Column, is_dangling: Column) -> Column:
        return F.struct(
            dst.alias("node"),
            contribution.alias("share"),
            is_dangling.alias("dead_end"),
        )

    # Each node also sends itself a zero contribution, so nodes without incoming edges are not dropped.
    contributions = F.transform(
        "targets",
        lambda dst: make_message(dst, F.col("score") / F.size("targets"), F.lit(False)),
    )
    messages = F.array_append(
        F.coalesce(contributions, F.array()),
        make_message(F.col("node"), F.lit(0.0), F.isnull("targets")),
    )
    scores = links.select(
        "node", F.isnull("targets").alias("dead_end"), F.lit(1 / n_nodes).alias("score")
    )
    for _ in range(iterations):
        dangling_mass = F.coalesce(
            scores.filter("dead_end").agg(F.sum("score")).scalar(), F.lit(0.0)
        )
        messages_by_node = (
            links.join(scores.hint("shuffle_hash"), "node")
            .select(F.inline(messages))
            .groupBy("node")
        )
        aggregated = messages_by_node.agg(
            F.max("dead_end").alias("dead_end"), F.sum("share").alias("share")
        )
        score = (1 - damping) / n_nodes + damping * (
            F.col("share") + dangling_mass / n_nodes
        )
        scores = materialize(
            aggregated.select("node", "dead_end", score.alias("score"))
        )
    links.unpersist()
    return scores.select("node", "score")
