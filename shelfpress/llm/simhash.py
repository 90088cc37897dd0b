"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002).

Fingerprints are deduplicated before comparison, so any number of exact copies becomes a single point. Vantage-point
trees find the edges between nearby points, and the groups are the connected components of the resulting graph.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from shelfpress.llm.frames import document_key, unique_column_name
from shelfpress.llm.vantage_tree import find_near_duplicate_edges
from shelfpress.operators.graph import connected_components
from shelfpress.operators.lookup import salted_join
from shelfpress.workspace import stage

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
DEFAULT_SHARD_SIZE = 1 << 17
_HASH_SEED = 42
_SLAB_BYTES = 1 << 18
_WHITESPACE_PATTERN = re.compile(rb"\s")


def _iter_shingle_hashes(text: bytes, shingle_words: int) -> Iterator[np.ndarray]:
    """Yield a text's shingle hashes one block at a time, carrying each block's last words over to the next."""
    start, words, width = 0, [], shingle_words
    while start < len(text):
        boundary = _WHITESPACE_PATTERN.search(text, start + _SLAB_BYTES)
        stop, had_shingle = boundary.end() if boundary else len(text), len(
            words
        ) >= shingle_words
        words = words[-shingle_words:] + text[start:stop].lower().split()
        if stop == len(text):
            width = min(shingle_words, len(words))
        shingles = map(
            b" ".join, zip(*(words[had_shingle + offset :] for offset in range(width)))
        )
        yield np.fromiter(map(xxh64_intdigest, shingles, repeat(_HASH_SEED)), np.uint64)
        start = stop


def simhash(text: bytes, shingle_words: int) -> bytes:
    """Return an 8-byte fingerprint of the bits set in more than half of the XXH64 hashes of a text's word shingles.

    ASCII letters are lowercased and every occurrence of a shingle counts. A text shorter than ``shingle_words``
    forms a single shingle, and a text with no words has an all-zero fingerprint.
    """
    bit_counts = np.zeros(64, np.uint32)
    n_shingles = 0
    for hashes in _iter_shingle_hashes(text, shingle_words):
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint32)
        )
        n_shingles += len(hashes)
    return np.packbits(bit_counts > n_shingles // 2).tobytes()


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return each document's ``doc_id``, ``key`` and ``fingerprint``, the ``simhash`` of its full text as a long."""

    @F.arrow_udf("long")
    def fingerprint_udf(texts: pa.Array) -> pa.Array:
        packed = b"".join(simhash(text.as_py() or b"", shingle_words) for text in texts)
        return pa.array(np.frombuffer(packed, np.int64))

    fingerprint = fingerprint_udf(F.col("text").cast("binary"))
    return docs.select(
        "doc_id", document_key().alias("key"), fingerprint.alias("fingerprint")
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    shard_size: int = DEFAULT_SHARD_SIZE,
) -> DataFrame:
    """Group near duplicates, returning each row's ``doc_id``, ``fingerprint``, ``component_id``, ``key`` and ``leader``.

    Fingerprints are linked if their Hamming distance is at most ``max_distance``. ``component_id`` is the smallest
    ``doc_id`` in the connected component, and ``leader`` is that document's ``document_key``. ``shard_size`` is the
    number of fingerprints compared per task and does not affect the result.

    Null and empty texts have fingerprint 0 and are linked like any other. Long texts are hashed in full, block by
    block. Null ids sort last, ties on ``doc_id`` are broken by key, and duplicate rows are preserved. Other columns
    are ignored, and an empty input returns an empty result.
    """
    fingerprints = stage(compute_fingerprints(docs, shingle_words))

    def get_first_per_group(df: DataFrame, group_col: str) -> DataFrame:
        return df.groupBy(group_col).agg(F.min("first").alias("first"))

    sort_key = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "key")
    points = stage(
        get_first_per_group(fingerprints.withColumn("first", sort_key), "fingerprint")
    )
    components = connected_components(
        find_near_duplicate_edges(points, max_distance, shard_size)
    )
    linked = stage(
        points.join(components.withColumnRenamed("node", "fingerprint"), "fingerprint")
    )
    with_leader = salted_join(
        linked.drop("first"),
        get_first_per_group(linked, "component"),
        ["component"],
        spread_by=["fingerprint"],
    )
    leaders = get_first_per_group(
        points.unionByName(with_leader.drop("component")), "fingerprint"
    )
    return salted_join(
        fingerprints, leaders, ["fingerprint"], spread_by=["key"]
    ).select(
        "doc_id",
        "fingerprint",
        F.col("first.doc_id").alias("component_id"),
        "key",
        F.col("first.key").alias("leader"),
    )


def keep_leaders(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Deduplicate ``docs`` to one row per ``find_near_duplicate_groups`` group, even if the leader row is repeated.

    All columns are preserved.
    """
    key_col = unique_column_name(docs, "key")
    row_number_col = unique_column_name(docs, "copy")
    leaders = (
        groups.filter(F.col("key") == F.col("leader"))
        .select(F.col("key").alias(key_col))
        .distinct()
    )
    leader_docs = docs.withColumn(key_col, document_key()).join(
        leaders, key_col, "left_semi"
    )
    dedup_window = Window.partitionBy(key_col).orderBy(
        F.to_json(F.struct("*").dropFields("text"))
    )
    return (
        leader_docs.withColumn(row_number_col, F.row_number().over(dedup_window))
        .filter(F.col(row_number_col) == 1)
        .drop(key_col, row_number_col)
    )
