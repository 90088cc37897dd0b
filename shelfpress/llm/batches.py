"""Helpers for processing Arrow batches inside Spark tasks."""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession

CHUNK_BYTES = 4 << 20


class _PickleByValue:
    def __init__(self, value: object):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self):
        return pickle.loads, (self._pickled,)


def share(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model of bounded size together with its class, so executors do not need the package installed."""
    return spark.sparkContext.broadcast(_PickleByValue(model))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integer values in each segment. Segments may be empty."""
    return np.diff(lengths_to_offsets(values)[offsets])


def list_lengths(lists: pa.Array) -> np.ndarray:
    return pc.list_value_length(lists).fill_null(0).to_numpy()


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def find(
    sorted_values: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Binary-search a non-empty sorted array, returning each query's index and whether it was found."""
    indices = np.minimum(
        np.searchsorted(sorted_values, queries), len(sorted_values) - 1
    )
    return indices, sorted_values[indices] == queries


def chunk_slices(sizes: np.ndarray, limit: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield row slices with a total size of about ``limit``, so working memory is independent of the batch size."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
            start + 1,
        )
        yield slice(start, stop)
        # Arrow's allocator would otherwise retain buffers of every size it has ever allocated.
        pa.default_memory_pool().release_unused()
        start = stop


def byte_lengths(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).fill_null(0).to_numpy()


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on ASCII whitespace, returning a flat array of words and the word count per text (0 for null)."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    non_empty = byte_lengths(words) > 0
    return words.filter(pa.array(non_empty)), segment_sums(
        non_empty, lengths_to_offsets(list_lengths(word_lists))
    )


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in all columns."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_start)


def pack_records(records: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Pack each segment of fixed-width records into a blob. Spark transfers blobs far faster than lists of structs."""
    records = np.ascontiguousarray(records)
    offsets = lengths_to_offsets(lengths) * (records.nbytes // max(len(records), 1))
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(records.reshape(-1).view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers).cast(
        pa.binary()
    )


def unpack_records(
    blobs: pa.Array | pa.ChunkedArray, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of ``pack_records`` back into records and segment lengths."""
    records = np.frombuffer(b"".join(blobs.to_numpy(zero_copy_only=False)), dtype)
    return records, byte_lengths(blobs) // dtype.itemsize


def count_words_per_text(
    words: pa.Array, n_words: np.ndarray
) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Return the vocabulary and the word index, text index and count of each pair, sorted by word and text index."""
    encoded = words.dictionary_encode()
    n_texts = len(n_words)
    pairs = encoded.indices.to_numpy().astype(np.int64) * n_texts + np.repeat(
        np.arange(n_texts), n_words
    )
    pairs.sort()
    starts = run_starts(pairs)
    return (
        encoded.dictionary,
        *np.divmod(pairs[starts], n_texts),
        np.diff(starts, append=len(pairs)),
    )
