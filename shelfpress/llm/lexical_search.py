"""BM25 search over a document-partitioned inverted index.

Each task indexes its input in *segments* of bounded size, so indexing needs no shuffle and posting lists are bounded
by the segment size, even for common terms. Search joins query terms to their posting lists, uses ``top_k`` to rank
each segment for one block of queries at a time, and merges the per-segment results. All scores are integers, so they
do not depend on summation order.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from shelfpress.llm.batches import (
    pack_records,
    byte_lengths,
    count_words_per_text,
    unpack_records,
    list_lengths,
    lengths_to_offsets,
    chunk_slices,
)
from shelfpress.llm.text import ascii_lower, extract_words
from shelfpress.llm.top_k import Postings, top_k_documents
from shelfpress.operators.lookup import salted_join, prefilter_captures
from shelfpress.session import get_shuffle_partitions
from shelfpress.workspace import stage

# A term is a run of digits, ASCII letters and non-ASCII characters.
TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_TERM_TRANSLATION_TABLE = bytes(
    code if code > 127 or chr(code).isalnum() else 0 for code in range(256)
).lower()

_POSTING_DTYPE = np.dtype([("document", "<u2"), ("count", "<u4")])
_MAX_SEGMENT_DOCUMENTS = 1 << 16
_INDEX_SCHEMA = pa.schema(
    {
        "segment": pa.int64(),
        "term": pa.string(),
        "n_documents": pa.int64(),
        "postings": pa.binary(),
        "doc_ids": pa.list_(pa.int64()),
        "lengths": pa.list_(pa.int64()),
    }
)
_HIT_SCHEMA = pa.schema(
    {"query": pa.int64(), "doc_id": pa.int64(), "score": pa.int64()}
)


@dataclass(frozen=True)
class RankingConfig:
    """BM25 parameters, with ``k1`` in tenths and ``b`` in percent. The other two settings only affect performance.

    A posting list is short if it covers at most ``short_share`` of its segment's documents. Each task processes
    queries in blocks of about ``block_terms`` terms in total.
    """

    k1_tenths: int = 8
    b_percent: int = 75
    short_share: float = 0.125
    block_terms: int = 1 << 17

    def __post_init__(self):
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100 or self.block_terms < 1:
            raise ValueError(
                "k1 must not be negative, b must be from 0 to 100, and a block needs a term."
            )


@dataclass(frozen=True)
class LexicalIndex:
    """Inverted index: ``lists`` holds ``postings`` per ``term`` and ``segment``; ``segments`` holds document metadata.

    ``n_documents`` is the number of documents with at least one term, and ``n_terms`` is the total term occurrences.
    """

    lists: DataFrame
    segments: DataFrame
    n_documents: int
    n_terms: int


def _split_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return all ``TERM_PATTERN`` matches, with ASCII letters lowercased, and the number of terms in each text."""
    joined = b" ".join([b"", *texts.fill_null(b"").to_pylist(), b""]).translate(
        _TERM_TRANSLATION_TABLE
    )
    is_term_byte = np.frombuffer(joined, np.uint8) != 0
    starts, stops = (
        np.flatnonzero(is_term_byte[1:] != is_term_byte[:-1]).reshape(-1, 2).T
    )
    terms = pack_records(
        np.frombuffer(joined.translate(None, b"\0"), np.uint8), stops - starts
    ).view(pa.string())
    return terms, np.diff(
        np.searchsorted(starts, lengths_to_offsets(byte_lengths(texts) + 1))
    )


def _index_segment(docs: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Yield one metadata row for the segment, then one row per term. Documents are numbered in ``doc_id`` order."""
    segment_id = docs["row"][0]
    docs = docs.sort_by("doc_id")
    words, doc_lengths = _split_terms(docs["text"])
    terms, term_indices, doc_indices, term_freqs = count_words_per_text(
        words, doc_lengths
    )
    postings = np.empty(len(term_indices), _POSTING_DTYPE)
    doc_freqs = np.bincount(term_indices)
    postings["document"], postings["count"] = doc_indices, term_freqs
    metadata_row = {
        "segment": segment_id.as_py(),
        "doc_ids": docs["doc_id"].to_pylist(),
        "lengths": doc_lengths,
    }
    yield pa.RecordBatch.from_pylist([metadata_row], _INDEX_SCHEMA)
    null_column = pa.nulls(len(terms), pa.list_(pa.int64()))
    columns = [
        pa.repeat(segment_id, len(terms)),
        terms,
        doc_freqs,
        pack_records(postings, doc_freqs),
        null_column,
        null_column,
    ]
    yield pa.record_batch(columns, schema=_INDEX_SCHEMA)


def build_index(docs: DataFrame, segment_bytes: int = 12 << 20) -> LexicalIndex:
    """Index all terms in ``text``, in segments of about ``segment_bytes``. A longer text is indexed without splitting.

    Null or empty texts have no terms, so they never match and are excluded from corpus statistics. Every row is a
    document: duplicates are counted and returned separately, and ``doc_id`` may be null. Other columns are ignored.
    """
    min_doc_bytes = math.ceil(segment_bytes / _MAX_SEGMENT_DOCUMENTS)

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in chunk_slices(
                np.maximum(byte_lengths(batch["text"]), min_doc_bytes), segment_bytes
            ):
                yield from _index_segment(batch[row_slice])

    texts = docs.select(
        F.monotonically_increasing_id().alias("row"),
        F.col("doc_id").cast("long").alias("doc_id"),
        F.col("text").cast("string").cast("binary").alias("text"),
    )
    index_df = stage(
        texts.mapInArrow(index_partition, from_arrow_schema(_INDEX_SCHEMA))
    )
    segments = index_df.where(F.isnotnull("lengths")).select(
        "segment", "doc_ids", "lengths"
    )
    doc_lengths = segments.select(F.explode("lengths").alias("length"))
    n_documents, n_terms = doc_lengths.agg(
        F.count_if(F.col("length") > 0), F.sum("length")
    ).first()
    posting_lists = index_df.where(F.isnotnull("term")).drop("doc_ids", "lengths")
    return LexicalIndex(posting_lists, segments, n_documents, n_terms or 0)


def _rank_segment(
    posting_lists: pa.Table,
    segment: pa.Table,
    corpus_stats: tuple[int, int],
    k: int,
    config: RankingConfig,
) -> pa.Table:
    """Return the top ``k`` documents in one segment for each query referenced by ``posting_lists``."""
    if not len(posting_lists):
        return _HIT_SCHEMA.empty_table()
    (n_documents, n_terms), b, doc_lengths = (
        corpus_stats,
        config.b_percent,
        segment["lengths"][0].as_py(),
    )
    length_norms = np.array(
        [
            config.k1_tenths * (100 - b + b * length * n_documents // n_terms)
            for length in doc_lengths
        ]
    )
    records, doc_freqs = unpack_records(posting_lists["postings"], _POSTING_DTYPE)
    doc_indices = records["document"].astype(np.intp)
    term_freqs = records["count"].astype(np.int64)
    impacts = 10**9 * term_freqs // (1000 * term_freqs + length_norms[doc_indices])
    postings = [
        Postings(doc_indices[start:stop], impacts[start:stop])
        for start, stop in pairwise(lengths_to_offsets(doc_freqs))
    ]
    is_long = (doc_freqs > config.short_share * len(doc_lengths)).tolist()

    query_weights = posting_lists["uses"].combine_chunks()
    postings_by_query = {}
    list_indices = np.repeat(np.arange(len(posting_lists)), list_lengths(query_weights))
    query_ids, weights = (
        field.to_numpy().tolist() for field in query_weights.flatten().flatten()
    )
    for list_idx, query_id, weight in zip(list_indices.tolist(), query_ids, weights):
        postings_by_query.setdefault(query_id, ([], []))[is_long[list_idx]].append(
            (weight, postings[list_idx])
        )
    hits = [
        (query_id, *hit)
        for query_id, query_postings in postings_by_query.items()
        for hit in top_k_documents(*query_postings, len(doc_lengths), k)
    ]
    query_id, doc_idx, score = np.array(hits, np.int64).reshape(-1, 3).T
    return pa.table(
        [query_id, segment["doc_ids"][0].values.take(doc_idx), score],
        schema=_HIT_SCHEMA,
    )


def _join_query_terms(posting_lists: DataFrame, query_terms: DataFrame) -> DataFrame:
    """Join posting lists to query terms, salting the join because common terms have a long list in every segment.

    Each list's salt range equals its number of postings, so a term is spread across tasks in proportion to its load.
    """
    salted_lists = posting_lists.withColumn(
        "draw", F.pmod(F.xxhash64("segment"), "n_documents")
    )
    return salted_join(
        salted_lists, query_terms, ["term"], spread_by=["draw"], how="inner"
    )


def rank_documents(
    index: LexicalIndex,
    queries: DataFrame,
    k: int = 10,
    config: RankingConfig = RankingConfig(),
) -> DataFrame:
    """Return the top ``k`` documents for each query ``text`` as ``item_id``, 1-based ``rank``, ``doc_id``, ``score``.

    Each term contributes its inverse document frequency scaled by 1,000 times a term frequency factor of up to
    1,000,000, both rounded down. Repeated query terms count each time, and query length is unlimited.

    Only positive scores are returned, so a null or empty query produces no rows. Ties are broken by ascending
    ``doc_id``, nulls last. Queries are deduplicated; rows with the same ``item_id`` (including null) but different
    text are ranked separately. Other columns are ignored, and an empty index or query table produces empty output.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    distinct_queries = queries.select(
        "item_id", F.col("text").cast("string").alias("text")
    ).distinct()
    terms = extract_words(ascii_lower(F.col("text")), TERM_PATTERN).alias("terms")
    tokenized_queries = stage(
        distinct_queries.select(
            F.monotonically_increasing_id().alias("query"), "item_id", terms
        )
    )
    n_blocks = (
        tokenized_queries.agg(F.sum(F.size("terms"))).first()[0] or 0
    ) // config.block_terms + 1
    term_occurrences = tokenized_queries.select(
        "query", F.explode("terms").alias("term")
    )

    posting_lists = prefilter_captures(index.lists, term_occurrences, ["term"])
    corpus_stats = (index.n_documents, index.n_terms)
    idf = F.log((2 * index.n_documents + 2) / (2 * F.sum("n_documents") + 1))
    term_weights = (
        posting_lists.groupBy("term")
        .agg(F.floor(1000 * idf).alias("weight"))
        .where(F.col("weight") > 0)
    )
    block = F.pmod(F.xxhash64("query"), F.lit(n_blocks)).alias("block")
    grouped_counts = (
        term_occurrences.groupBy("term", "query").count().groupBy("term", block)
    )
    query_weights = F.transform(
        "uses",
        lambda entry: F.struct(
            entry["query"], (entry["count"] * F.col("weight")).alias("weight")
        ),
    )
    query_terms = grouped_counts.agg(
        F.collect_list(F.struct("query", "count")).alias("uses")
    ).join(term_weights, "term")
    matched_lists = _join_query_terms(posting_lists, query_terms).select(
        "segment", "block", "postings", query_weights.alias("uses")
    )
    explode_blocks_expr = f"explode(sequence(0L, {n_blocks - 1})) AS block"
    segments = index.segments.selectExpr(
        "segment AS segment", explode_blocks_expr, "doc_ids", "lengths"
    )

    def rank_segment(segment_lists: pa.Table, segment: pa.Table) -> pa.Table:
        return _rank_segment(segment_lists, segment, corpus_stats, k, config)

    # Ranking is expensive relative to its input size, so fix the partition count to stop Spark from coalescing.
    n_partitions = get_shuffle_partitions(queries.sparkSession)
    group_keys = ["segment", "block"]
    left, right = (
        df.repartition(n_partitions, *group_keys).groupBy(*group_keys)
        for df in (matched_lists, segments)
    )
    hits = left.cogroup(right).applyInArrow(
        rank_segment, from_arrow_schema(_HIT_SCHEMA)
    )
    rank = F.row_number().over(
        Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    )
    top_hits = hits.withColumn("rank", rank).where(F.col("rank") <= k)
    return top_hits.join(tokenized_queries, "query").select(
        "item_id", "rank", "doc_id", "score"
    )
