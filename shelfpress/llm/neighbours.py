"""Approximate nearest neighbours by inner product: beam search on an NN-descent graph (Dong, Charikar and Li, 2011).

NN-descent is initialized from random groups. Each iteration joins every node to its neighbours, compares those
pairwise, and joins the better links back to their source nodes. A query keeps a beam of the best nodes seen so far and
expands the best unvisited ones, one join per hop, until none remain. Recall is measured against an exact search for a
sample of queries, and the beam is widened if it is too low. If the widest beam still falls short, the search falls
back to comparing blocks of queries with every node.

Identical vectors are deduplicated into one node. Nodes are partitioned into blocks of bounded size, which exchange
links and vectors as messages (see ``parcels``). During the build, a vector is sent once to each block that needs it,
quantized to one byte per component. A search leaves the vectors on their shards and sends the queries to them; it
compares in single precision and computes final scores in double. Blocks are processed in waves and queries in groups,
so intermediate data stays proportional to the graph size. Every wave and hop is checkpointed to shared storage, and
the checkpoint is deleted once the next one is complete.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from shelfpress.llm import link_lists as steps
from shelfpress.llm.batches import list_lengths
from shelfpress.llm.link_lists import (
    LINK_DTYPE,
    SCORE_TOLERANCE,
    GraphLayout,
    to_records,
)
from shelfpress.llm.parcels import (
    Superstep,
    count_records,
    run_superstep,
    filter_by_kind,
    tree_merge,
    rows_to_messages,
    messages_to_rows,
)
from shelfpress.operators.lookup import salted_join
from shelfpress.workspace import IterationCheckpoints, stage

logger = logging.getLogger(__name__)

_START_GROUP = 1024
_N_ENTRY_NODES = 4
# Fraction of the beam expanded per hop. A lower value wastes fewer visits on nodes later evicted, but needs more joins.
_BEAM_EXPANSION_FRACTION = 0.25
# Products of components up to this magnitude stay finite in single precision.
_MAX_MAGNITUDE = 1e15
_LINKS_PER_MERGE = 1 << 17
_MAX_WAVES = 8
# A shard stores only its own vectors, so it can hold the nodes of several blocks.
_BLOCKS_PER_SHARD = 4
_EXPECTED_HOPS = 8


@dataclass(frozen=True)
class NNDescentConfig:
    """Graph construction settings.

    Each node links to ``degree`` others. The build stops once an iteration changes at most a ``tolerance`` fraction of
    the links, or after ``max_passes``. A block holds up to ``block_nodes`` nodes, fewer if their neighbours' vectors
    could exceed ``block_bytes``. Every block may send links to the same hub node, so each task merges the links of at
    most ``fan_in`` senders.
    """

    degree: int = 32
    tolerance: float = 0.2
    max_passes: int = 12
    block_nodes: int = 1 << 14
    block_bytes: int = 160 << 20
    fan_in: int = 1024

    def __post_init__(self):
        if self.degree < 1 or self.fan_in < 2:
            raise ValueError("The degree must be at least 1, and fan_in at least 2.")


@dataclass(frozen=True)
class BeamSearchConfig:
    """Beam search settings.

    Each query keeps its top ``beam`` nodes. Recall is measured on ``probe_queries`` sampled queries. The beam width is
    doubled while recall is below ``min_recall``, with a fallback to exact search beyond ``max_beam``. A task handles
    at most about ``task_queries`` queries, and a hop follows about ``block_links`` links per graph block; the remaining
    queries are queued.
    """

    beam: int = 256
    max_beam: int = 4096
    min_recall: float = 0.93
    probe_queries: int = 256
    task_queries: int = 1 << 15
    block_links: int = 1 << 21


@dataclass(frozen=True)
class NeighbourGraph:
    """A nearest-neighbour graph index.

    ``nodes`` holds each ``node``'s ``vector`` and ``ids``. ``vectors`` holds messages keyed by shard, and ``links``
    holds messages keyed by block.
    """

    nodes: DataFrame
    vectors: DataFrame
    links: DataFrame
    layout: GraphLayout
    fan_in: int
    max_results: int

    def edges(self) -> DataFrame:
        """Return one row per link from ``owner`` to ``node``, with the approximate ``score`` used to select it."""
        return messages_to_rows(filter_by_kind(self.links, "links"), LINK_DTYPE).drop(
            "fresh"
        )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    is_finite = F.forall(
        "embedding", lambda value: F.coalesce(F.abs(value) < math.inf, F.lit(False))
    )
    is_valid = (
        F.isnotnull("vec_id")
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    return df.filter(is_valid).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").alias("vector")
    )


def _max_abs_component() -> Column:
    return F.greatest(F.array_max("vector"), -F.array_min("vector")).cast("double")


def _to_vector_messages(
    df: DataFrame, kind: str, scale: Column, layout: GraphLayout, n_blocks: int
) -> DataFrame:
    """Serialize each ``node``'s ``vector / scale`` in single precision, scaling down further if it could overflow."""

    def to_vector_records(batch: pa.RecordBatch) -> np.ndarray:
        matrix = np.zeros((len(batch), layout.dimensions))
        vectors = batch["vector"]
        matrix[np.arange(layout.dimensions) < list_lengths(vectors)[:, None]] = (
            vectors.flatten().to_numpy()
        )
        scaled = matrix / batch["scale"].to_numpy()[:, None]
        return to_records(layout.vector(), batch["node"].to_numpy(), -np.inf, 1, scaled)

    vector = F.slice("vector", 1, layout.dimensions)
    scale = F.greatest(scale, _max_abs_component() / _MAX_MAGNITUDE)
    return rows_to_messages(
        df.select("node", vector.alias("vector"), scale.alias("scale")),
        kind,
        to_vector_records,
        n_blocks,
    )


def _merged(
    messages: DataFrame, kind: str, limit: int, layout: GraphLayout, fan_in: int
) -> DataFrame:
    return tree_merge(
        partial(steps.merge_links, kind=kind, limit=limit),
        filter_by_kind(messages, kind),
        layout.n_blocks,
        fan_in,
    )


def _gather_neighbourhoods(
    gather_step: Superstep, links: DataFrame, layout: GraphLayout, fan_in: int
) -> DataFrame:
    reverse_links = _merged(links, "back", layout.degree, layout, fan_in)
    return run_superstep(
        gather_step,
        layout.n_blocks,
        filter_by_kind(links, "centres", "forward"),
        reverse_links,
    )


def _generate_candidates(
    neighbourhoods: DataFrame, links: DataFrame, layout: GraphLayout
) -> DataFrame:
    """Fetch the vectors of all members of ``neighbourhoods`` and compare them to generate candidate links."""
    fetch_step, local_join_step = (
        partial(step, layout=layout)
        for step in (steps.supply_vectors, steps.introduce_neighbours)
    )
    member_vectors = run_superstep(
        fetch_step,
        layout.n_blocks,
        filter_by_kind(links, "coarse"),
        filter_by_kind(neighbourhoods, "wanted"),
    )
    return run_superstep(
        local_join_step,
        layout.n_blocks,
        filter_by_kind(neighbourhoods, "neighbourhoods"),
        member_vectors,
    )


def _run_nn_descent(
    partitioned_vectors: DataFrame,
    n_nodes: int,
    layout: GraphLayout,
    config: NNDescentConfig,
) -> DataFrame:
    """Run NN-descent and return the messages from the last ``accept_offers`` step, deleting earlier checkpoints."""
    link_checkpoints = IterationCheckpoints()
    neighbourhood_checkpoints = IterationCheckpoints()
    n_blocks = layout.n_blocks
    parallelism = partitioned_vectors.sparkSession.sparkContext.defaultParallelism
    wave_starts = range(
        0, n_blocks, parallelism * math.ceil(n_blocks / (parallelism * _MAX_WAVES))
    )

    def update_links(
        links: DataFrame,
        candidates: DataFrame,
        seed: int,
        first: bool = True,
        last: bool = True,
    ) -> DataFrame:
        update_step = partial(
            steps.accept_offers, layout=layout, seed=seed, first=first, last=last
        )
        candidates = _merged(candidates, "offers", layout.degree, layout, config.fan_in)
        return link_checkpoints.replace_all(
            run_superstep(
                update_step,
                n_blocks,
                filter_by_kind(links, "coarse", "links"),
                candidates,
            )
        )

    init_step = partial(steps.offer_first_links, layout=layout, group_size=_START_GROUP)
    gather_step = partial(steps.gather_neighbourhoods, layout=layout)
    links = update_links(
        partitioned_vectors,
        run_superstep(
            init_step, n_blocks, filter_by_kind(partitioned_vectors, "coarse", "dealt")
        ),
        seed=0,
    )
    for iteration in range(1, config.max_passes + 1):
        if (
            count_records(links, "changes")
            <= config.tolerance * n_nodes * layout.degree
        ):
            return links
        neighbourhoods = neighbourhood_checkpoints.add(
            _gather_neighbourhoods(gather_step, links, layout, config.fan_in)
        )
        for wave_start in wave_starts:
            candidates = _generate_candidates(
                neighbourhoods.filter(
                    F.col("sender").between(
                        wave_start, wave_start + wave_starts.step - 1
                    )
                ),
                links,
                layout,
            )
            links = update_links(
                links,
                candidates,
                iteration,
                first=wave_start == wave_starts[0],
                last=wave_start == wave_starts[-1],
            )
        neighbourhood_checkpoints.clear()
    logger.warning(
        "The neighbour graph may still have been changing after max_passes=%d.",
        config.max_passes,
    )
    return links


def build_graph(
    vectors: DataFrame, max_results: int, config: NNDescentConfig = NNDescentConfig()
) -> NeighbourGraph:
    """Index ``vec_id`` and ``embedding`` for searches that return up to ``max_results`` rows per query.

    A row is dropped if its id is null or its vector is null, zero, or has a null or non-finite component. Shorter
    vectors are zero-padded, duplicate rows are counted once, and other columns are ignored. Ties are broken by smaller
    id, so a node stores only as many ids of identical vectors as a search could return.
    """
    valid_df = _filter_valid_vectors(vectors)
    degree = config.degree
    typical_magnitude = F.pow(F.lit(2.0), F.floor(F.avg(F.log2(_max_abs_component()))))
    stats = valid_df.agg(
        F.count_distinct(F.xxhash64("vector")),
        F.max(F.size("vector")),
        typical_magnitude,
    )
    n_nodes, dimensions, scale = (value or 1 for value in stats.first())
    block_nodes = min(
        config.block_nodes, max(config.block_bytes // (8 * degree * dimensions), 64)
    )
    parallelism = vectors.sparkSession.sparkContext.defaultParallelism
    n_blocks = max(
        math.ceil(n_nodes / block_nodes), min(parallelism, n_nodes // _START_GROUP)
    )
    n_shards = min(
        n_blocks, parallelism * math.ceil(n_blocks / (parallelism * _BLOCKS_PER_SHARD))
    )
    layout = GraphLayout(n_blocks, n_shards, dimensions, degree)
    checkpoints = IterationCheckpoints()

    ranked = valid_df.distinct().withColumn(
        "turn", F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    )
    ids = F.collect_list("vec_id").alias("ids")
    deduplicated = (
        ranked.filter(F.col("turn") <= max_results + 1).groupBy("vector").agg(ids)
    )
    bucket = F.pmod(F.xxhash64("vector"), F.lit(n_blocks))
    index_in_bucket = (
        F.row_number()
        .over(Window.partitionBy(bucket).orderBy(F.xxhash64("vector"), "vector"))
        .cast("long")
        - 1
    )
    nodes = checkpoints.add(
        deduplicated.withColumn("node", index_in_bucket * n_blocks + bucket)
    )

    messages = _to_vector_messages(
        nodes, "vectors", F.lit(float(scale)), layout, n_blocks
    )
    partitioned_vectors = checkpoints.add(
        run_superstep(partial(steps.deal_vectors, layout=layout), n_blocks, messages)
    )
    links = _run_nn_descent(partitioned_vectors, n_nodes, layout, config)
    return NeighbourGraph(
        nodes,
        filter_by_kind(partitioned_vectors, "vectors"),
        links,
        layout,
        config.fan_in,
        max_results,
    )


class _BeamSearch:
    """Search the graph for the ``n_queries`` rows of ``queries``, in groups that are started one after another.

    Each query follows about ``n_links`` links. Each group is partitioned into blocks small enough for one task to
    merge their beams of ``beam_width`` nodes. Neither grouping nor partitioning affects the results.
    """

    def __init__(
        self,
        graph: NeighbourGraph,
        queries: DataFrame,
        n_queries: int,
        config: BeamSearchConfig,
        beam_width: int,
        n_links: int,
    ):
        self._graph = graph
        self._layout = graph.layout
        self._width = beam_width
        self._stages = IterationCheckpoints()
        # Each query component sent to a shard takes about as much space as one link.
        cost_per_query = (
            n_links + _EXPECTED_HOPS * graph.layout.n_shelves * graph.layout.dimensions
        )
        group_size = min(
            math.ceil(config.block_links * graph.layout.n_blocks / cost_per_query),
            math.ceil(config.task_queries / 2),
        )
        self._n_groups = math.ceil(n_queries / group_size) or 1
        self._max_ahead = min(
            _EXPECTED_HOPS * group_size, config.task_queries - group_size
        )
        self._n_blocks = min(group_size, n_queries) * beam_width // _LINKS_PER_MERGE + 1
        self._n_places = self._n_groups * self._n_blocks
        self._queries = _to_vector_messages(
            queries, "queries", _max_abs_component(), graph.layout, self._n_places
        )

    def enter(self, entry_points: DataFrame) -> DataFrame:
        """Checkpoint the queries with each ``owner``'s ``entry_points``: a ``node`` and, if known, its ``score``."""

        def to_link_records(batch: pa.RecordBatch) -> np.ndarray:
            return to_records(
                LINK_DTYPE,
                *(batch[name].to_numpy() for name in ("owner", "node", "score")),
                False,
            )

        return self._stages.add(
            self._queries.union(
                rows_to_messages(
                    entry_points, "entries", to_link_records, self._n_places
                )
            )
        )

    def walk(
        self,
        initial_messages: DataFrame,
        adjacency: DataFrame,
        result_checkpoints: IterationCheckpoints,
    ) -> DataFrame:
        """Run beam search for the queries in ``initial_messages`` and return their ``finished`` beams.

        The beams are added to ``result_checkpoints``, and all intermediate checkpoints are deleted.
        """
        stride = math.ceil(_BEAM_EXPANSION_FRACTION * self._width)
        hop_checkpoints = IterationCheckpoints()
        finished_beams = []
        advance_step = partial(
            steps.advance_beams,
            layout=self._layout,
            beam=self._width,
            stride=stride,
            n_places=self._n_places,
        )
        visit_step = partial(steps.visit, layout=self._layout)
        n_records = F.col("n_records")
        metrics = [
            F.sum(F.when(F.col("kind") == kind, n_records)).alias(kind)
            for kind in ("queries", "finished")
        ]
        n_started_groups = 0
        n_active_queries = 0
        messages = []
        while n_active_queries or n_started_groups < self._n_groups:
            if (
                n_started_groups < self._n_groups
                and n_active_queries <= self._max_ahead
            ):
                messages.append(self._group(initial_messages, n_started_groups))
                n_started_groups += 1
            hop = hop_checkpoints.replace_all(
                run_superstep(advance_step, self._n_blocks, *messages).observe(
                    observation := Observation(), *metrics
                )
            )
            n_active_queries = observation.get["queries"] or 0
            messages = []
            if observation.get["finished"] or not n_active_queries:
                finished_beams.append(
                    result_checkpoints.add(filter_by_kind(hop, "finished"))
                )
            if n_active_queries:
                score_requests = run_superstep(
                    visit_step,
                    self._layout.n_shelves,
                    adjacency,
                    filter_by_kind(hop, "visits"),
                )
                messages = [
                    filter_by_kind(hop, "queries", "beams"),
                    self._offers(steps.score_slots, hop, score_requests),
                ]
        hop_checkpoints.clear()
        self._stages.clear()
        return reduce(DataFrame.union, finished_beams)

    def exact(self, limit: int) -> DataFrame:
        """Return each query's exact top candidates, as in ``finalists``, by comparing it with every node."""
        queries = self._stages.add(self._queries)
        group_results = []
        for group_index in range(self._n_groups):
            candidates = self._offers(
                steps.visit_all, self._group(queries, group_index)
            )
            candidates = _merged(
                candidates, "offers", self._width, self._layout, self._graph.fan_in
            )
            group_results.append(
                self._chosen(candidates, "offers", limit, self._n_blocks)
            )
        return messages_to_rows(
            reduce(DataFrame.union, group_results), LINK_DTYPE
        ).drop("fresh")

    def finalists(self, finished_beams: DataFrame, limit: int) -> DataFrame:
        """Return each ``node`` that may be in the top ``limit`` of an ``owner``'s beam, with its ``score``."""
        return messages_to_rows(
            self._chosen(finished_beams, "finished", limit, self._n_places), LINK_DTYPE
        ).drop("fresh")

    def _chosen(
        self, beams: DataFrame, kind: str, limit: int, n_blocks: int
    ) -> DataFrame:
        select_step = partial(
            steps.choose_finalists,
            layout=self._layout,
            kind=kind,
            beam=self._width,
            limit=limit,
        )
        # Checkpoint before deserializing, or each task would need a second Python worker that lingers and holds memory.
        return self._stages.add(run_superstep(select_step, n_blocks, beams))

    def _group(self, messages: DataFrame, number: int) -> DataFrame:
        first_block = number * self._n_blocks
        block = F.col("block")
        return messages.filter(
            block.between(first_block, first_block + self._n_blocks - 1)
        ).withColumn("block", block - first_block)

    def _offers(
        self, score_fn: Callable, queries: DataFrame, *requests: DataFrame
    ) -> DataFrame:
        """Replicate the queries to every shard as ``visitors`` messages and return the shards' scored candidates."""
        step = partial(
            score_fn,
            layout=self._layout,
            beam=self._width,
            n_query_blocks=self._n_blocks,
        )
        shard_ids = F.explode(F.sequence(F.lit(0), F.lit(self._layout.n_shelves - 1)))
        replicated_queries = (
            filter_by_kind(queries, "queries")
            .withColumn("kind", F.lit("visitors"))
            .withColumn("block", shard_ids)
        )
        return run_superstep(
            step,
            self._layout.n_shelves,
            self._graph.vectors,
            replicated_queries,
            *requests,
        )


def _exact_search(
    graph: NeighbourGraph,
    queries: DataFrame,
    n_queries: int,
    config: BeamSearchConfig,
    beam_width: int,
    limit: int,
) -> DataFrame:
    # A candidate includes its owner and score, so it takes about as much space as three links.
    return _BeamSearch(
        graph,
        queries,
        n_queries,
        config,
        beam_width,
        3 * beam_width * graph.layout.n_shelves,
    ).exact(limit)


def _mean_recall(candidates: DataFrame, ground_truth: DataFrame) -> float:
    """Return the mean recall of ``candidates`` over the probe queries.

    ``ground_truth`` holds each probe's number of true neighbours (``n_best``) and their minimum score (``least``).
    """
    is_hit = F.col("score") >= F.col("least") - SCORE_TOLERANCE * F.abs("least")
    hit_counts = (
        candidates.join(F.broadcast(ground_truth), "owner")
        .filter(is_hit)
        .groupBy("owner")
        .count()
    )
    recall = F.least(F.coalesce("count", F.lit(0)), "n_best") / F.col("n_best")
    return (
        ground_truth.join(hit_counts, "owner", "left")
        .agg(F.coalesce(F.avg(recall), F.lit(1.0)))
        .first()[0]
    )


def _search_with_min_recall(
    graph: NeighbourGraph, queries: DataFrame, limit: int, config: BeamSearchConfig
) -> tuple[DataFrame, float]:
    """Return top-``limit`` candidates that meet ``min_recall``, and the recall measured on the probe queries."""
    layout = graph.layout
    beam_width = max(config.beam, limit)
    probes = queries.orderBy(F.xxhash64("query_id"), "node").limit(config.probe_queries)
    exact_neighbours = _exact_search(
        graph, probes, config.probe_queries, config, limit, limit
    )
    ground_truth = stage(
        exact_neighbours.groupBy("owner").agg(
            F.count("*").alias("n_best"), F.min("score").alias("least")
        )
    )

    adjacency_checkpoints = IterationCheckpoints()
    result_checkpoints = IterationCheckpoints()
    n_queries = queries.count()
    shard_step = partial(steps.shelve_neighbourhoods, layout=layout)
    adjacency = adjacency_checkpoints.add(
        _gather_neighbourhoods(shard_step, graph.links, layout, graph.fan_in)
    )
    unknown_score = F.lit(math.nan).alias("score")
    entry_points = queries.select(
        F.col("node").alias("owner"), F.explode("entries").alias("node"), unknown_score
    )
    while True:
        beam_search = _BeamSearch(
            graph,
            queries,
            n_queries,
            config,
            beam_width,
            2 * layout.degree * beam_width,
        )
        initial_messages = beam_search.enter(entry_points)
        result_checkpoints.clear()
        finished_beams = beam_search.walk(
            initial_messages, adjacency, result_checkpoints
        )
        candidates = beam_search.finalists(finished_beams, limit)
        if (
            recall := _mean_recall(candidates, ground_truth)
        ) >= config.min_recall or 2 * beam_width > config.max_beam:
            break
        logger.info(
            "A beam of %d has recall %.3f, so it is doubled.", beam_width, recall
        )
        entry_points = messages_to_rows(finished_beams, LINK_DTYPE)
        beam_width = 2 * beam_width
    adjacency_checkpoints.clear()
    result_checkpoints.clear()
    if recall >= config.min_recall:
        return candidates, recall
    logger.warning(
        "Recall is only %.3f within max_beam=%d, so every node is compared.",
        recall,
        config.max_beam,
    )
    return (
        _exact_search(
            graph, queries, n_queries, config, max(config.beam, limit), limit
        ),
        1.0,
    )


def search(
    graph: NeighbourGraph,
    queries: DataFrame,
    k: int,
    config: BeamSearchConfig = BeamSearchConfig(),
) -> DataFrame:
    """Return each query's approximate top ``k``: ``query_id``, 1-based ``rank``, ``vec_id`` and the exact ``score``.

    Every row also includes the measured ``recall``. A query never matches its own ``vec_id``, ties are broken by
    smaller id, and there are fewer than ``k`` results only if fewer rows are reachable. Invalid and duplicate query
    rows are handled as in ``build_graph``, and an empty table on either side gives an empty result.
    """
    if not 0 < k <= graph.max_results:
        raise ValueError(f"This graph serves from 1 to {graph.max_results} results.")
    valid_queries = (
        _filter_valid_vectors(queries)
        .distinct()
        .withColumnRenamed("vec_id", "query_id")
    )
    n_buckets = graph.layout.n_blocks
    # A query's entry points are a few random nodes, plus the node with the same vector if there is one.
    with_own_node = salted_join(
        valid_queries,
        graph.nodes.select("vector", F.col("node").alias("home")),
        ["vector"],
        ["query_id"],
    )
    bucket = F.pmod(F.xxhash64("query_id"), F.lit(n_buckets))
    entry_points = F.array_compact(
        F.array("home", *(bucket + i * n_buckets for i in range(_N_ENTRY_NODES)))
    )
    indexed_queries = with_own_node.select(
        "*",
        F.monotonically_increasing_id().alias("node"),
        entry_points.alias("entries"),
    )
    staged_queries = IterationCheckpoints().add(indexed_queries)

    candidates, recall = _search_with_min_recall(graph, staged_queries, k + 1, config)
    query_vectors = staged_queries.select(
        F.col("node").alias("owner"), "query_id", F.col("vector").alias("wanted")
    )
    pairs = salted_join(
        candidates.drop("score"), graph.nodes, ["node"], ["owner"], "inner"
    ).join(query_vectors, "owner")
    products = F.zip_with(
        "wanted", "vector", lambda x, y: F.coalesce(x.cast("double") * y, F.lit(0.0))
    )
    scored = pairs.withColumn(
        "score", F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)
    )
    matches = scored.withColumn("vec_id", F.explode("ids")).filter(
        F.col("vec_id") != F.col("query_id")
    )
    rank = F.row_number().over(
        Window.partitionBy("owner").orderBy(F.desc("score"), "vec_id")
    )
    ranked = matches.select(
        "query_id", rank.alias("rank"), "vec_id", "score", F.lit(recall).alias("recall")
    )
    return ranked.filter(F.col("rank") <= k)
