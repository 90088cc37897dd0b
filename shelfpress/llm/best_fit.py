"""Hierarchical best-fit packing of documents into sequences without unnecessary truncation (Ding et al., 2024).

Pieces are hash-partitioned into partitions of bounded size, and each partition is packed with best-fit decreasing.
Nearly full bins are finalized there. The rest move up a tree as items: each node packs its children's residual bins in
the same way, and the root finalizes the remainder. Packing uses only keys and lengths; token ids are joined back last.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from shelfpress.llm.batches import (
    pack_records,
    byte_lengths,
    lengths_to_offsets,
    share,
    chunk_slices,
)
from shelfpress.llm.frames import join_fields, unique_column_name
from shelfpress.llm.tokenizing import Encoder
from shelfpress.workspace import stage

_PIECE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids": pa.binary(),
    }
)
_PLACEMENT_SCHEMA = "key long, sequence_id long, offset long, node long, residual long"


@dataclass(frozen=True)
class PackingTreeConfig:
    """Settings for hierarchical best-fit packing.

    A sequence holds ``capacity`` tokens and is nearly full if its unused fraction is at most ``slack``.
    A node packs about ``node_items`` items and has up to ``fan_in`` children.
    """

    capacity: int = 4096
    slack: float = 0.002
    node_items: int = 1 << 15
    fan_in: int = 16

    def __post_init__(self):
        if self.capacity < 1 or not 2 <= self.fan_in <= self.node_items:
            raise ValueError(
                "The capacity must be at least 1, and fan_in from 2 to node_items."
            )


def split_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = 4096,
    specials_as_text: bool = False,
) -> DataFrame:
    """Tokenize each ``text`` in full, append ``end_id``, and split only after every ``capacity`` tokens.

    Each output row has the ``doc_id``, the zero-based ``piece`` index, its ``start`` in the document, its ``length``,
    and its ``ids`` as little-endian 32-bit integers. A null or empty text yields only the end id. Duplicate rows yield
    duplicate pieces, and ``doc_id`` may be null. Other columns are ignored, and empty input gives an empty result.
    ``specials_as_text`` is passed to the ``Encoder``.
    """
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    encoder = share(
        docs.sparkSession, Encoder(definition, specials_as_text=specials_as_text)
    )
    end_token = np.array([end_id], np.uint32)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[rows]
            for batch in batches
            for rows in chunk_slices(byte_lengths(batch["text"]))
        ):
            encoded = encoder.value.encode(chunk["text"])
            ids = np.concatenate(
                [part for tokens in encoded for part in (tokens, end_token)]
            ).astype("<u4", copy=False)
            n_ids = np.array([len(tokens) + 1 for tokens in encoded])
            n_pieces = -(-n_ids // capacity)
            row = np.repeat(np.arange(len(chunk)), n_pieces)
            piece = np.arange(len(row)) - lengths_to_offsets(n_pieces)[row]
            length = np.minimum(n_ids[row] - piece * capacity, capacity)
            columns = [
                chunk["doc_id"].take(row),
                piece,
                piece * capacity,
                length,
                pack_records(ids, length),
            ]
            yield pa.record_batch(columns, schema=_PIECE_SCHEMA)

    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.col("text").cast("string").alias("text"),
    )
    return texts.mapInArrow(tokenize_and_split, from_arrow_schema(_PIECE_SCHEMA))


def assign_best_fit_bins(
    lengths: Sequence[int], capacity: int
) -> Iterator[tuple[int, int]]:
    """Yield each item's bin and offset, using the fullest bin that fits (the oldest on ties) or else a new one."""
    bins_by_free_space, n_bins = [], 0
    for length in lengths:
        if (index := bisect_left(bins_by_free_space, (length,))) < len(
            bins_by_free_space
        ):
            free_space, bin_id = bins_by_free_space.pop(index)
        else:
            free_space = capacity
            bin_id = n_bins
            n_bins = n_bins + 1
        yield bin_id, capacity - free_space
        insort(bins_by_free_space, (free_space - length, bin_id))


def _pack_nodes(items: DataFrame, config: PackingTreeConfig) -> DataFrame:
    """Pack the items of each ``node``. A bin is keyed by its first item, which carries its ``residual`` size, if any.

    To bound the parent's load, a node passes up only its emptiest bins. The others would not benefit: a merge
    requires a bin that is at most half full, and best fit leaves at most one of those per node.
    """

    def pack_node(node: pa.Table) -> pa.Table:
        node = node.sort_by([("length", "descending"), ("key", "ascending")])
        keys = node["key"].to_numpy()
        lengths = node["length"].to_numpy()
        bins, offsets = np.array(
            list(assign_best_fit_bins(lengths.tolist(), config.capacity))
        ).T
        sizes = np.bincount(bins, lengths).astype(np.int64)
        first_items = np.unique(bins, return_index=True)[1]
        emptiest = np.argsort(sizes, kind="stable")[
            : config.node_items // config.fan_in
        ]
        is_final = np.ones(len(node), bool)
        is_final[first_items[emptiest]] = (
            sizes[emptiest] >= (1 - config.slack) * config.capacity
        )
        placements = {
            "key": keys,
            "sequence_id": keys[first_items[bins]],
            "offset": offsets,
            "node": node["node"],
        }
        return pa.table(
            {**placements, "residual": pa.array(sizes[bins], mask=is_final)}
        )

    return stage(items.groupBy("node").applyInArrow(pack_node, _PLACEMENT_SCHEMA))


def _resolve_child_placements(parents: DataFrame, children: DataFrame) -> DataFrame:
    """Remap the items of each residual bin to the sequence and offset assigned to that bin higher in the tree."""
    bin_placements = parents.selectExpr(
        "key AS sequence_id", "sequence_id AS final", "offset AS shift"
    )
    return children.join(bin_placements, "sequence_id", "left").selectExpr(
        "key",
        "coalesce(final, sequence_id) AS sequence_id",
        "offset + coalesce(shift, 0) AS offset",
    )


def pack_best_fit(
    pieces: DataFrame, config: PackingTreeConfig = PackingTreeConfig()
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within that sequence. Sequences have no gaps.

    Only ``length`` is read; a value that is null or not between 1 and the capacity raises ``ValueError``. Pieces of
    equal length are placed in row order. Duplicate rows are all placed, and empty input gives an empty result. Other
    columns pass through unless they share a name with an output column.
    """
    key = unique_column_name(pieces, "row")
    staged = stage(pieces.withColumn(key, F.monotonically_increasing_id()))
    n_pieces, n_valid = staged.agg(
        F.count("*"), F.count_if(F.col("length").between(1, config.capacity))
    ).first()
    if n_valid < n_pieces:
        raise ValueError(
            f"{n_pieces - n_valid} pieces have no length from 1 to {config.capacity}."
        )

    # Hash partitioning gives every partition the corpus's length distribution, regardless of input order.
    n_nodes = max(math.ceil(n_pieces / config.node_items), 1)
    node = F.pmod(F.xxhash64(key), F.lit(n_nodes)).alias("node")
    levels = [
        _pack_nodes(
            staged.select(F.col(key).alias("key"), F.col("length").cast("long"), node),
            config,
        )
    ]
    while n_nodes > 1:
        residuals = levels[-1].where(F.isnotnull("residual"))
        items = residuals.selectExpr(
            "key", "residual AS length", f"node div {config.fan_in} AS node"
        )
        levels.append(_pack_nodes(items, config))
        n_nodes = math.ceil(n_nodes / config.fan_in)
    placements = reduce(_resolve_child_placements, reversed(levels)).select(
        "key", "sequence_id", "offset"
    )
    return join_fields(staged, F.col(key), placements).drop(key)
