"""Pack training examples into sequences using vector bin packing (Panigrahy, Talwar, Uyeda and Wieder, 2011).

A sequence has three limits: tokens, segments, and tokens that contribute to the loss. The dot-product heuristic fills
one sequence at a time, always choosing the piece whose three demands best match the remaining capacity.

Pieces are hash-partitioned into pools of a few thousand, and each pool is packed independently. Token ids are
therefore shuffled only once, at the cost of one partially filled sequence per pool.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import astuple, dataclass
from itertools import groupby
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from shelfpress.llm.batches import byte_lengths, lengths_to_offsets, share, chunk_slices
from shelfpress.llm.tokenizing import Encoder

_MAX_TASKS = 1 << 16
_PIECE_SCHEMA = pa.schema(
    [
        *(
            (name, pa.int64())
            for name in (
                "doc_id",
                "example_id",
                "start",
                "length",
                "loss_tokens",
                "doc_tokens",
            )
        ),
        ("ids", pa.binary()),
    ]
)
_PLACED_PIECE_SCHEMA = pa.schema(
    [*_PIECE_SCHEMA, ("sequence_id", pa.int64()), ("offset", pa.int64())]
)


@dataclass(frozen=True)
class SequenceLimits:
    """Capacity limits for a single sequence."""

    tokens: int = 4096
    segments: int = 128
    loss_tokens: int = 4096

    def __post_init__(self):
        if min(astuple(self)) < 1:
            raise ValueError("Every limit must be at least 1.")


def _piece_bounds(
    n_prompt_tokens: int, n_tokens: int, limits: SequenceLimits
) -> Iterator[tuple[int, int]]:
    """Yield the start and end of each piece of an example, making each as long as an empty sequence allows."""
    start = 0
    while start < n_tokens:
        end = min(
            n_tokens,
            start + limits.tokens,
            max(start, n_prompt_tokens) + limits.loss_tokens,
        )
        yield start, end
        start = end


def split_examples(
    examples: DataFrame, encoder: Encoder, eos_id: int, limits: SequenceLimits
) -> DataFrame:
    """Tokenize ``prompt`` and ``text``, append ``eos_id``, and split examples that exceed ``limits`` into pieces."""
    shared_encoder = share(examples.sparkSession, encoder)
    eos = np.array([eos_id], np.uint32)

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key_counts = Counter()
        for batch in batches:
            for row_slice in chunk_slices(
                byte_lengths(batch["prompt"]) + byte_lengths(batch["text"])
            ):
                chunk, pieces = batch[row_slice], []
                prompts, texts = (
                    shared_encoder.value.encode(chunk[name])
                    for name in ("prompt", "text")
                )
                doc_ids, keys = (chunk[name].to_pylist() for name in ("doc_id", "key"))
                for doc_id, key, prompt, text in zip(doc_ids, keys, prompts, texts):
                    token_ids = np.concatenate([prompt, text, eos]).astype(
                        "<u4", copy=False
                    )
                    # Give duplicate rows distinct example ids so that they are spread across pools.
                    example_id = key ^ key_counts[key]
                    key_counts[key] += 1
                    for start, stop in _piece_bounds(
                        len(prompt), len(token_ids), limits
                    ):
                        n_loss_tokens = max(stop - max(start, len(prompt)), 0)
                        token_bytes = token_ids[start:stop].tobytes()
                        pieces.append(
                            (
                                doc_id,
                                example_id,
                                start,
                                stop - start,
                                n_loss_tokens,
                                len(token_ids),
                                token_bytes,
                            )
                        )
                yield pa.record_batch(
                    list(map(list, zip(*pieces))), schema=_PIECE_SCHEMA
                )

    keyed = examples.withColumn("key", F.xxhash64("doc_id", "prompt", "text"))
    return keyed.mapInArrow(split_batches, from_arrow_schema(_PIECE_SCHEMA))


def dot_product_bins(demands: np.ndarray, capacity: np.ndarray) -> Iterator[np.ndarray]:
    """Yield each bin's row indices into ``demands``. Sizes are normalized by capacity; ties go to the first row."""
    pending = np.arange(len(demands))
    pending_demands = np.ascontiguousarray(demands.T, np.float64)
    while len(pending):
        remaining_capacity = capacity.astype(np.float64)
        selected = []
        candidates = np.arange(len(pending))
        candidate_demands = pending_demands
        while len(candidates):
            best = np.argmax(remaining_capacity / capacity**2 @ candidate_demands)
            selected.append(candidates[best])
            remaining_capacity -= candidate_demands[:, best]
            fits = (candidate_demands <= remaining_capacity[:, None]).all(axis=0)
            fits[best] = False
            candidates = candidates[fits]
            candidate_demands = candidate_demands.compress(fits, axis=1)
        yield pending[selected]
        pending = np.delete(pending, selected)
        pending_demands = np.ascontiguousarray(
            np.delete(pending_demands, selected, axis=1)
        )


def _split_by_pool(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        pools, starts, counts = np.unique(
            batch["pool"].to_numpy(), return_index=True, return_counts=True
        )
        for pool, start, count in zip(pools.tolist(), starts, counts):
            yield pool, batch.slice(start, count).drop_columns("pool")


def _chunk_pool(batches: Iterator[pa.RecordBatch], max_rows: int) -> Iterator[pa.Table]:
    """Yield a pool in chunks of at most ``max_rows`` rows, so that memory stays bounded even for an oversized pool."""
    buffered = []
    for batch in batches:
        table = pa.Table.from_batches([*buffered, batch])
        while len(table) > max_rows:
            yield table[:max_rows]
            table = table[max_rows:]
        buffered = table.to_batches()
    yield pa.Table.from_batches(buffered)


def place_pieces(
    pieces: DataFrame, limits: SequenceLimits, n_pools: int, max_pieces: int
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to the output of ``split_examples``, packing up to ``max_pieces`` at once."""
    capacity = np.array(astuple(limits))

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pool, pool_batches in groupby(_split_by_pool(batches), itemgetter(0)):
            next_id = pool << 32
            for chunk in _chunk_pool(map(itemgetter(1), pool_batches), max_pieces):
                lengths = chunk["length"].to_numpy()
                demands = np.column_stack(
                    [lengths, np.ones_like(lengths), chunk["loss_tokens"].to_numpy()]
                )
                sequence_ids = np.empty_like(lengths)
                offsets = np.empty_like(lengths)
                for bin_rows in dot_product_bins(demands, capacity):
                    sequence_ids[bin_rows], offsets[bin_rows] = (
                        next_id,
                        lengths_to_offsets(lengths[bin_rows])[:-1],
                    )
                    next_id += 1
                yield from pa.table(
                    [*chunk.columns, sequence_ids, offsets], schema=_PLACED_PIECE_SCHEMA
                ).to_batches()

    piece_hash = F.xxhash64("example_id", "start")
    partitioned = pieces.withColumn(
        "pool", F.pmod(piece_hash, F.lit(n_pools))
    ).repartition(min(n_pools, _MAX_TASKS), "pool")
    return partitioned.sortWithinPartitions("pool", piece_hash).mapInArrow(
        pack_partition, from_arrow_schema(_PLACED_PIECE_SCHEMA)
    )


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    limits: SequenceLimits = SequenceLimits(),
    prompt_col: str | None = None,
    pool_size: int = 4096,
    specials_as_text: bool = False,
) -> DataFrame:
    """Tokenize and pack documents, returning one row per piece with its position in a sequence.

    An example consists of the token ids of ``prompt_col``, if given, then those of ``text``, then ``eos_id``. All
    tokens except the prompt contribute to the loss. An example is split only if it exceeds ``limits``, and every token
    belongs to exactly one piece.

    Each piece has its ``doc_id``, the example's token count ``doc_tokens``, its ``start`` within the example, its
    ``length``, ``loss_tokens`` (the number of trailing tokens that contribute to the loss), its ``ids`` as
    little-endian 32-bit integers, and its ``sequence_id`` and ``offset``. Ties are broken by hash, so the result is
    deterministic. ``specials_as_text`` is passed to ``Encoder``.

    Null text is treated as empty and produces only ``eos_id``. Duplicate rows are packed once per occurrence, and
    ``doc_id`` may be null. Other columns are ignored, and an empty table gives an empty result.
    """
    examples = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        (F.col(prompt_col) if prompt_col else F.lit(None))
        .cast("string")
        .alias("prompt"),
        F.col("text").cast("string").alias("text"),
    )
    n_rows, n_bytes = examples.agg(
        F.count("*"), F.sum(F.octet_length(F.concat_ws("", "prompt", "text")))
    ).first()
    # Assume about three bytes per token. An inaccurate estimate only affects the pool size.
    estimated_pieces = n_rows + (n_bytes or 0) / (
        3 * min(limits.tokens, limits.loss_tokens)
    )
    encoder = Encoder(
        Path(tokenizer_path).read_text(encoding="utf-8"),
        specials_as_text=specials_as_text,
    )
    pieces = split_examples(examples, encoder, eos_id, limits)
    return place_pieces(
        pieces, limits, max(math.ceil(estimated_pieces / pool_size), 1), 2 * pool_size
    ).drop("example_id")


def assemble_sequences(
    pieces: DataFrame, pad_id: int, limits: SequenceLimits = SequenceLimits()
) -> DataFrame:
    """Return one row per ``sequence_id`` with ``n_tokens``, ``ids``, and ``segments`` for attention and loss masks.

    The ids are padded to the token limit unless ``n_tokens`` is a power of two.
    """
    parts = F.sort_array(
        F.collect_list(F.struct("offset", "length", "loss_tokens", "doc_id", "ids"))
    )
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), parts.alias("parts")
    )
    n_padding = (
        F.when(F.bit_count("n_tokens") == 1, 0)
        .otherwise(limits.tokens - F.col("n_tokens"))
        .cast("int")
    )
    padding = F.unhex(F.repeat(F.lit(pad_id.to_bytes(4, "little").hex()), n_padding))
    ids = F.aggregate("parts", F.lit(b""), lambda acc, part: F.concat(acc, part["ids"]))
    segments = F.transform("parts", lambda part: part.dropFields("ids"))
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.concat(ids, padding).alias("ids"),
        segments.alias("segments"),
    )
