"""Per-block tasks for building and searching the nearest-neighbour graph: vector scoring and top-k link selection.

Each step reads and sends typed messages through ``parcels``. The ``neighbours`` module orchestrates the steps.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from shelfpress.llm.batches import find, lengths_to_offsets, run_starts
from shelfpress.llm.parcels import Mailbox, assign_blocks, splitmix_hash

LINK_DTYPE = np.dtype(
    [("owner", "<i8"), ("node", "<i8"), ("score", "<f4"), ("fresh", "?")]
)
SCORE_TOLERANCE = 1e-5
_NODE_DTYPE = np.dtype("<i8")
_SLOT_DTYPE = np.dtype("<i4")
_REQUESTER_DTYPE = np.dtype([("owner", "<i8"), ("n_slots", "<i4")])
_NODE_BITS = 40
_MAX_PENDING_LINKS = 1 << 20
_FLOATS_PER_BATCH = 1 << 18
_FLOATS_PER_CACHE_BLOCK = 1 << 15


@dataclass(frozen=True)
class GraphLayout:
    """Graph size and partitioning parameters, which determine the record dtypes.

    The graph is partitioned into ``n_blocks`` blocks for construction and ``n_shelves`` shards for search.
    ``divmod(node, n_shelves)`` gives a node's slot and shard.
    """

    n_blocks: int
    n_shelves: int
    dimensions: int
    degree: int

    def vector(self, coarse: bool = False) -> np.dtype:
        """Return the dtype of a vector stored as ``values`` scaled by ``unit``, quantized to int8 if ``coarse``.

        ``floor`` is the score threshold that a new link of the ``node`` must exceed.
        """
        values_field = ("values", "i1" if coarse else "<f4", (self.dimensions,))
        return np.dtype(
            [("node", "<i8"), ("floor", "<f4"), ("unit", "<f4"), values_field]
        )

    def neighbourhood(self) -> np.dtype:
        """Return the dtype of a neighbourhood.

        ``members`` holds indices into the block's requested nodes, fresh members first, padded with the centre.
        """
        members_field = ("members", "<i4", (2 * self.degree + 1,))
        return np.dtype(
            [("centre", "<i8"), ("size", "<i4"), ("n_fresh", "<i4"), members_field]
        )

    def signpost(self) -> np.dtype:
        """Return the dtype of an adjacency record: the slots and shards of ``size`` members, including the centre."""
        shape = (2 * self.degree + 1,)
        shards_field = ("shelves", np.min_scalar_type(self.n_shelves), shape)
        return np.dtype(
            [
                ("centre", "<i8"),
                ("size", "<i4"),
                ("slots", _SLOT_DTYPE, shape),
                shards_field,
            ]
        )


def to_records(record: np.dtype, *fields: np.ndarray | float) -> np.ndarray:
    records = np.empty(len(fields[0]), record)
    for name, values in zip(record.names, fields, strict=True):
        records[name] = values
    return records


class Links(NamedTuple):
    """Columnar edge list in which ``row`` indexes a sorted array of owners. A link is ``fresh`` until expanded."""

    row: np.ndarray
    node: np.ndarray
    score: np.ndarray
    fresh: np.ndarray

    @classmethod
    def found(cls, row: np.ndarray, node: np.ndarray, score: np.ndarray) -> Links:
        return cls(row, node, score, np.ones(len(row), bool))

    @classmethod
    def read(cls, mailbox: Mailbox, kind: str, owners: np.ndarray) -> Links:
        links = mailbox.read(kind, LINK_DTYPE)
        return cls(
            np.searchsorted(owners, links["owner"]),
            links["node"],
            links["score"],
            links["fresh"],
        )

    def take(self, indices: np.ndarray) -> Links:
        return Links(*(column[indices] for column in self))

    def records(self, owners: np.ndarray) -> np.ndarray:
        return to_records(LINK_DTYPE, owners[self.row], *self[1:])

    def ranks(self) -> np.ndarray:
        """Return each link's zero-based rank within its row. The links must be sorted by row."""
        return (
            np.arange(len(self.row))
            - lengths_to_offsets(np.bincount(self.row))[self.row]
        )

    def floors(self, n_rows: int, limit: int) -> np.ndarray:
        """Return the lowest of each row's top ``limit`` scores, or ``-inf`` if the row has fewer links."""
        thresholds = np.full(n_rows, -np.inf, np.float32)
        kth_links = self.take(self.ranks() == limit - 1)
        thresholds[kth_links.row] = kth_links.score
        return thresholds


def _top_k(batches: list[Links], limit: int) -> Links:
    links = Links(*map(np.concatenate, zip(*batches)))
    order = np.argsort(pair_keys := links.row << _NODE_BITS | links.node)
    links = links.take(np.minimum.reduceat(order, run_starts(pair_keys[order])))
    # Map the float bits to an integer key that sorts by descending score.
    bits = links.score.view(np.uint32)
    order = np.argsort(
        links.row << 32 | np.where(bits >> 31, bits, bits ^ 0x7FFFFFFF), kind="stable"
    )
    return links.take(order[links.ranks() < limit])


def top_distinct_links(batches: Iterable[Links], limit: int) -> Links:
    """Return each row's top ``limit`` links by descending score, keeping the first of any duplicate links to a node."""
    buffered = [
        Links.found(
            np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.float32)
        )
    ]
    n_pending = 0
    for batch in batches:
        buffered.append(batch)
        n_pending += len(batch.row)
        if n_pending > max(_MAX_PENDING_LINKS, len(buffered[0].row)):
            buffered, n_pending = [_top_k(buffered, limit)], 0
    return _top_k(buffered, limit)


class Vectors:
    """Vector ``records`` read from a mailbox and sorted by node ID."""

    def __init__(self, mailbox: Mailbox, kind: str, record: np.dtype):
        records = mailbox.read(kind, record)
        self.records = records.take(np.argsort(records["node"]))
        self.nodes, self.floors = (
            self.records["node"].copy(),
            self.records["floor"].copy(),
        )

    def matrix(self) -> np.ndarray:
        return self.records["values"] * self.records["unit"][:, None]


def _send_top_links(
    mailbox: Mailbox,
    kind: str,
    owners: np.ndarray,
    batches: Iterable[Links],
    limit: int,
    n_blocks: int,
) -> None:
    links = top_distinct_links(batches, limit)
    mailbox.send(
        kind, links.records(owners), assign_blocks(owners, n_blocks)[links.row]
    )


def _batch_slices(n_neighbourhoods: int, layout: GraphLayout) -> Iterator[slice]:
    batch_size = max(
        _FLOATS_PER_BATCH
        // (2 * layout.degree * max(layout.dimensions, 2 * layout.degree)),
        1,
    )
    return (
        slice(start, start + batch_size)
        for start in range(0, n_neighbourhoods, batch_size)
    )


def merge_links(mailbox: Mailbox, kind: str, limit: int) -> None:
    """Deduplicate links and keep the top ``limit`` for each owner."""
    owners = np.unique(mailbox.read(kind, LINK_DTYPE)["owner"])
    mailbox.keep(
        kind,
        top_distinct_links([Links.read(mailbox, kind, owners)], limit).records(owners),
    )


def deal_vectors(mailbox: Mailbox, layout: GraphLayout) -> None:
    """Send the block's ``vectors`` to their shards and quantize them.

    One quantized copy stays in the block as ``coarse``; another goes to a random block as ``dealt``.
    """
    vectors = Vectors(mailbox, "vectors", layout.vector())
    matrix = vectors.matrix()
    scales = np.maximum(np.abs(matrix).max(axis=1) / 127, np.finfo(np.float32).tiny)
    quantized = to_records(
        layout.vector(coarse=True),
        vectors.nodes,
        -np.inf,
        scales,
        np.rint(matrix / scales[:, None]),
    )
    mailbox.send("vectors", vectors.records, vectors.nodes % layout.n_shelves)
    mailbox.keep("coarse", quantized)
    mailbox.send("dealt", quantized, splitmix_hash(vectors.nodes, 1) % layout.n_blocks)


def offer_first_links(mailbox: Mailbox, layout: GraphLayout, group_size: int) -> None:
    """Generate initial candidate links from each node's nearest neighbours within two random groups.

    One group comes from the node's own block, the other from the block that received its ``dealt`` copy.
    """

    def find_nearest_in_groups(vectors: Vectors, seed: int) -> Iterator[Links]:
        matrix = vectors.matrix()
        shuffled = np.argsort(splitmix_hash(vectors.nodes, seed))
        for group in (
            np.array_split(shuffled, math.ceil(len(shuffled) / group_size))
            if len(shuffled)
            else ()
        ):
            scores = matrix[group] @ matrix[group].T
            k = min(layout.degree, len(group) - 1)
            np.fill_diagonal(scores, -np.inf)
            row = np.repeat(np.arange(len(group)), k)
            column = np.argpartition(-scores, k)[:, :k].ravel()
            yield Links.found(
                group[row], vectors.nodes[group[column]], scores[row, column]
            )

    for seed, kind in enumerate(["coarse", "dealt"], 2):
        vectors = Vectors(mailbox, kind, layout.vector(coarse=True))
        _send_top_links(
            mailbox,
            "offers",
            vectors.nodes,
            find_nearest_in_groups(vectors, seed),
            layout.degree,
            layout.n_blocks,
        )


def accept_offers(
    mailbox: Mailbox, layout: GraphLayout, seed: int, first: bool, last: bool
) -> None:
    """Merge candidate ``offers`` into each node's top ``links``. Only new links are fresh and recorded as ``changes``.

    The next iteration's neighbourhoods need no scores, only the ``centres``, their ``forward`` links, and the reverse
    links (``back``), which are sampled by random priority. An iteration may deliver its candidates in several rounds:
    fresh flags are cleared only before the ``first``, and neighbourhoods are prepared only after the ``last``.
    """
    vectors = Vectors(mailbox, "coarse", layout.vector(coarse=True))
    existing, candidates = (
        Links.read(mailbox, kind, vectors.nodes) for kind in ("links", "offers")
    )
    links = top_distinct_links(
        [existing._replace(fresh=existing.fresh & (not first)), candidates],
        layout.degree,
    )
    vectors.records["floor"], owners = (
        links.floors(len(vectors.nodes), layout.degree),
        vectors.nodes[links.row],
    )
    mailbox.keep("coarse", vectors.records)
    mailbox.keep("links", links.records(vectors.nodes))
    if not last:
        return

    mailbox.keep("changes", links.fresh[links.fresh])
    mailbox.keep("centres", vectors.nodes)
    mailbox.keep("forward", links._replace(score=0).records(vectors.nodes))
    targets, rows = np.unique(links.node, return_inverse=True)
    priorities = (
        splitmix_hash(splitmix_hash(owners, seed) ^ links.node, seed) % 128 + 128
    ).astype(np.float32)
    _send_top_links(
        mailbox,
        "back",
        targets,
        [Links(rows, owners, priorities, links.fresh)],
        layout.degree,
        layout.n_blocks,
    )


def _build_neighbourhoods(
    mailbox: Mailbox, layout: GraphLayout
) -> tuple[np.ndarray, ...]:
    """Return the block's centres with their member counts, fresh member counts and members.

    As in NN-descent, the members are a node's forward neighbours plus a sample of up to ``degree`` reverse neighbours.
    """
    centres = mailbox.read("centres", _NODE_DTYPE)
    link_sets = [
        Links.read(mailbox, "forward", centres),
        top_distinct_links([Links.read(mailbox, "back", centres)], layout.degree),
    ]
    fresh_first = [
        link_set.take(link_set.fresh == fresh)
        for fresh in (True, False)
        for link_set in link_sets
    ]
    links = top_distinct_links(
        (batch._replace(score=batch.fresh.astype(np.float32)) for batch in fresh_first),
        2 * layout.degree,
    )
    members = np.repeat(centres[:, None], 2 * layout.degree + 1, axis=1)
    members[links.row, links.ranks()] = links.node
    sizes, n_fresh = (
        np.bincount(rows, minlength=len(centres))
        for rows in (links.row, links.row[links.fresh])
    )
    return centres, sizes, n_fresh, members


def gather_neighbourhoods(mailbox: Mailbox, layout: GraphLayout) -> None:
    """Keep the ``neighbourhoods`` that have a fresh member, and request their members' vectors via ``wanted``."""
    centres, sizes, n_fresh, members = _build_neighbourhoods(mailbox, layout)
    has_fresh = n_fresh > 0
    requested_nodes, indices = np.unique(members[has_fresh], return_inverse=True)
    indices = indices.reshape(-1, members.shape[1])
    mailbox.keep(
        "neighbourhoods",
        to_records(
            layout.neighbourhood(),
            centres[has_fresh],
            sizes[has_fresh],
            n_fresh[has_fresh],
            indices,
        ),
    )
    mailbox.send(
        "wanted", requested_nodes, assign_blocks(requested_nodes, layout.n_blocks)
    )


def shelve_neighbourhoods(mailbox: Mailbox, layout: GraphLayout) -> None:
    """Send each node's neighbourhood to its shard as an adjacency record (``signposts``)."""
    centres, sizes, _, members = _build_neighbourhoods(mailbox, layout)
    adjacency = to_records(
        layout.signpost(), centres, sizes + 1, *np.divmod(members, layout.n_shelves)
    )
    mailbox.send("signposts", adjacency, centres % layout.n_shelves)


def supply_vectors(mailbox: Mailbox, layout: GraphLayout) -> None:
    """Answer ``wanted`` requests by sending each vector once to every requesting block, as ``supplied``."""
    vectors = Vectors(mailbox, "coarse", layout.vector(coarse=True))
    requested_rows = np.searchsorted(vectors.nodes, mailbox.read("wanted", _NODE_DTYPE))
    mailbox.send(
        "supplied", vectors.records.take(requested_rows), mailbox.senders("wanted")
    )


def introduce_neighbours(mailbox: Mailbox, layout: GraphLayout) -> None:
    """Run the NN-descent local join, generating candidate links between the members of each neighbourhood.

    A candidate is emitted if at least one of the pair is fresh and the score exceeds the receiving node's threshold.
    """
    vectors = Vectors(mailbox, "supplied", layout.vector(coarse=True))
    matrix, neighbourhoods = vectors.matrix(), mailbox.read(
        "neighbourhoods", layout.neighbourhood()
    )
    neighbourhoods = neighbourhoods.take(
        np.argsort(neighbourhoods["n_fresh"], kind="stable")
    )

    def generate_candidates() -> Iterator[Links]:
        for batch in (
            neighbourhoods[batch_slice]
            for batch_slice in _batch_slices(len(neighbourhoods), layout)
        ):
            members = batch["members"].astype(np.int64)
            max_fresh = batch["n_fresh"].max()
            values = matrix.take(members, axis=0)
            scores = values @ values[:, :max_fresh].transpose(0, 2, 1).copy()
            thresholds = np.where(
                np.arange(members.shape[1]) < batch["size"][:, None],
                vectors.floors[members],
                np.nan,
            )
            above_threshold = np.flatnonzero(
                scores
                > np.minimum(thresholds[:, :, None], thresholds[:, None, :max_fresh])
            )
            centre, left, right = np.unravel_index(above_threshold, scores.shape)
            is_new = (right < left) & (right < batch["n_fresh"][centre])
            left = members[centre, left][is_new]
            right = members[centre, right][is_new]
            score = scores.ravel()[above_threshold[is_new]]
            for receiver, candidate in ((left, right), (right, left)):
                yield Links.found(receiver, vectors.nodes[candidate], score).take(
                    score > vectors.floors[receiver]
                )

    _send_top_links(
        mailbox,
        "offers",
        vectors.nodes,
        generate_candidates(),
        layout.degree,
        layout.n_blocks,
    )


def advance_beams(
    mailbox: Mailbox, layout: GraphLayout, beam: int, stride: int, n_places: int
) -> None:
    """Run one beam search step: merge ``offers`` into the ``beams`` of the ``queries`` and emit their next ``visits``.

    A query visits its entry points (``entries``) and then its best ``stride`` unvisited nodes per hop. Its vector is
    sent only once to each shard, in ``visitors``. An entry point that already has a score joins the beam immediately,
    which avoids a second visit. Once a query has visited its whole beam, the beam is sent as ``finished`` to one of
    ``n_places`` blocks and the query is dropped from later steps.
    """
    queries = Vectors(mailbox, "queries", layout.vector())
    entry_points, beams, candidates = (
        Links.read(mailbox, kind, queries.nodes)
        for kind in ("entries", "beams", "offers")
    )
    links = top_distinct_links(
        [entry_points.take(~np.isnan(entry_points.score)), beams, candidates], beam
    )
    to_visit = np.flatnonzero(links.fresh)[links.take(links.fresh).ranks() < stride]
    links.fresh[to_visit], queries.records["floor"] = False, links.floors(
        len(queries.nodes), beam
    )
    visits = Links(*map(np.concatenate, zip(links.take(to_visit), entry_points)))

    is_active = np.bincount(visits.row, minlength=len(queries.nodes)) > 0
    mailbox.keep("queries", queries.records[is_active])
    mailbox.keep("beams", links.take(is_active[links.row]).records(queries.nodes))
    finished = links.take(~is_active[links.row])
    mailbox.send(
        "finished",
        finished.records(queries.nodes),
        assign_blocks(queries.nodes, n_places)[finished.row],
    )
    mailbox.send(
        "visits",
        visits._replace(score=0).records(queries.nodes),
        visits.node % layout.n_shelves,
    )


def visit(mailbox: Mailbox, layout: GraphLayout) -> None:
    """Expand a shard's ``visits`` into scoring requests (``askers`` and ``slots``) for the neighbours' shards."""
    adjacency = mailbox.read("signposts", layout.signpost())
    visits = mailbox.read("visits", LINK_DTYPE)
    if not len(adjacency):
        return
    order = np.argsort(adjacency["centre"])
    indices, exists = find(adjacency["centre"][order], visits["node"])
    indices = order[indices[exists]]
    query_ids = visits["owner"][exists]
    batch_size = math.ceil(_FLOATS_PER_BATCH / layout.degree)
    for start in range(0, len(indices), batch_size):
        batch = adjacency.take(indices[start : start + batch_size])
        is_member = np.arange(2 * layout.degree + 1) < batch["size"][:, None]
        shard_order = np.argsort(shards := batch["shelves"][is_member], kind="stable")
        shards = shards[shard_order]
        owners = np.repeat(query_ids[start : start + batch_size], batch["size"])[
            shard_order
        ]
        runs = run_starts(shards, owners)
        mailbox.send(
            "askers",
            to_records(
                _REQUESTER_DTYPE, owners[runs], np.diff(runs, append=len(owners))
            ),
            shards[runs],
        )
        mailbox.send("slots", batch["slots"][is_member][shard_order], shards)


def score_slots(
    mailbox: Mailbox, layout: GraphLayout, beam: int, n_query_blocks: int
) -> None:
    """Score the requested ``slots`` for each query in ``askers``, and send the top candidates above its threshold."""
    requesters = mailbox.read("askers", _REQUESTER_DTYPE)
    all_slots = mailbox.read("slots", _SLOT_DTYPE)
    if not len(requesters):
        return
    queries, vectors = (
        Vectors(mailbox, kind, layout.vector()) for kind in ("visitors", "vectors")
    )
    all_rows = np.repeat(
        np.searchsorted(queries.nodes, requesters["owner"]).astype(np.int32),
        requesters["n_slots"],
    )
    query_matrix = queries.matrix()
    chunk_size = math.ceil(_FLOATS_PER_CACHE_BLOCK / layout.dimensions)
    shard_matrix = np.zeros(
        (vectors.nodes[-1] // layout.n_shelves + 1, layout.dimensions), np.float32
    )
    shard_matrix[vectors.nodes // layout.n_shelves] = vectors.matrix()

    def generate_candidates() -> Iterator[Links]:
        for start in range(0, len(all_slots), _FLOATS_PER_BATCH):
            rows, slots = (
                array[start : start + _FLOATS_PER_BATCH].astype(np.int64)
                for array in (all_rows, all_slots)
            )
            chunks = (
                slice(offset, offset + chunk_size)
                for offset in range(0, len(rows), chunk_size)
            )
            pairs = (
                (
                    query_matrix.take(rows[chunk], axis=0),
                    shard_matrix.take(slots[chunk], axis=0),
                )
                for chunk in chunks
            )
            scores = np.concatenate([np.einsum("ij,ij->i", *pair) for pair in pairs])
            above_threshold = np.flatnonzero(scores > queries.floors[rows])
            yield Links.found(
                rows[above_threshold],
                slots[above_threshold] * layout.n_shelves + mailbox.block,
                scores[above_threshold],
            )

    _send_top_links(
        mailbox, "offers", queries.nodes, generate_candidates(), beam, n_query_blocks
    )


def visit_all(
    mailbox: Mailbox, layout: GraphLayout, beam: int, n_query_blocks: int
) -> None:
    """Search the shard's ``vectors`` by brute force and send each query its top ``beam`` candidates."""
    queries, vectors = (
        Vectors(mailbox, kind, layout.vector()) for kind in ("visitors", "vectors")
    )
    query_matrix = queries.matrix()
    shard_matrix = vectors.matrix()
    if not len(shard_matrix):
        return
    k = min(beam, len(shard_matrix))
    batch_size = max(_MAX_PENDING_LINKS // len(shard_matrix), 1)

    def generate_candidates() -> Iterator[Links]:
        for start in range(0, len(query_matrix), batch_size):
            scores = query_matrix[start : start + batch_size] @ shard_matrix.T
            row = np.repeat(np.arange(len(scores)), k)
            column = scores.argpartition(-k)[:, -k:].ravel()
            yield Links.found(start + row, vectors.nodes[column], scores[row, column])

    _send_top_links(
        mailbox, "offers", queries.nodes, generate_candidates(), beam, n_query_blocks
    )


def choose_finalists(
    mailbox: Mailbox, layout: GraphLayout, kind: str, beam: int, limit: int
) -> None:
    """Keep each beam's top ``limit`` links, plus any that float32 rounding could have ranked below the cutoff."""
    query_ids = np.unique(mailbox.read(kind, LINK_DTYPE)["owner"])
    links = top_distinct_links([Links.read(mailbox, kind, query_ids)], beam)
    thresholds = links.floors(len(query_ids), limit)[links.row]
    within_tolerance = links.score >= thresholds - SCORE_TOLERANCE * (
        layout.dimensions + np.abs(thresholds)
    )
    mailbox.keep("finalists", links.take(within_tolerance).records(query_ids))
