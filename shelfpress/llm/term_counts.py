"""Per-source term counts using chunk factorization, which avoids tokenizing the full corpus.

Texts are split only on whitespace, and the resulting *chunks* are counted per document. Each distinct chunk in the
corpus is then tokenized once, its terms are joined to its counts, and the counts are re-aggregated by term.

The partial counts of a chunk or term are packed into a ``tally`` column, with one entry per language, source and
document. Document ids are tracked because two chunks of one document may contain the same term. Once a language
reaches the minimum document frequency, its ids are no longer needed and its entries are merged into one per source.
This keeps the row for a very frequent word as small as that for a rare one, while all results remain exact.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfpress.llm.batches import (
    pack_records,
    byte_lengths,
    count_words_per_text,
    unpack_records,
    run_starts,
    chunk_slices,
    split_words,
)

_ENTRY_DTYPE = np.dtype(
    [(name, "<i8") for name in ("lang", "source", "document", "count")]
)
# Sentinel that replaces the document id once the language has reached the minimum document frequency.
_MIN_DOCUMENTS_REACHED = -1
_SLAB_BYTES = 12 << 20
_PARTIAL_COUNTS_SCHEMA = "word string, tally binary"


def _build_partial_counts(
    words: pa.Array, word: np.ndarray, entries: np.ndarray, min_documents: int
) -> pa.RecordBatch:
    """Aggregate ``entries`` into one row per word. They must be sorted by ``word``, language, source and document."""
    doc_ids = entries["document"]
    lang_starts = run_starts(word, entries["lang"])
    doc_counts = np.zeros(len(word), np.int64)
    doc_counts[run_starts(word, doc_ids)] = 1
    doc_counts[doc_ids == _MIN_DOCUMENTS_REACHED] = min_documents
    meets_threshold = np.add.reduceat(doc_counts, lang_starts) >= min_documents
    doc_ids[np.repeat(meets_threshold, np.diff(lang_starts, append=len(word)))] = (
        _MIN_DOCUMENTS_REACHED
    )

    starts = run_starts(word, entries["lang"], entries["source"], doc_ids)
    aggregated = entries.take(starts)
    aggregated["count"] = np.add.reduceat(entries["count"], starts)
    return pa.record_batch(
        {"word": words, "tally": pack_records(aggregated, np.bincount(word[starts]))}
    )


def _disambiguate_hashes(hashes: list[int], seen: Counter) -> Iterator[int]:
    """Offset repeated hashes so that duplicate rows get distinct ids."""
    for row_hash in hashes:
        yield row_hash + seen[row_hash]
        seen[row_hash] += 1


def count_chunks(docs: DataFrame, min_documents: int) -> DataFrame:
    """Compute partial counts (``tally``) per lowercased chunk (``word``) for each block of documents a task reads.

    Document ids are derived from content rather than row order, so they are stable across task retries.
    """

    def count_block(block: pa.RecordBatch, seen: Counter) -> pa.RecordBatch:
        chunks, chunk_indices, text_indices, counts = count_words_per_text(
            *split_words(pc.ascii_lower(block["text"].cast(pa.string())))
        )
        doc_entries = np.zeros(len(block), _ENTRY_DTYPE)
        doc_entries["lang"], doc_entries["source"] = (
            block["lang"].to_numpy(),
            block["source"].to_numpy(),
        )
        doc_entries["document"] = list(
            _disambiguate_hashes(block["content"].to_pylist(), seen)
        )
        entries = doc_entries.take(text_indices)
        entries["count"] = counts
        return _build_partial_counts(chunks, chunk_indices, entries, min_documents)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = Counter()
        for batch in batches:
            order = pc.sort_indices(
                batch, [("lang", "ascending"), ("source", "ascending")]
            ).to_numpy()
            for row_slice in chunk_slices(
                byte_lengths(batch["text"])[order], _SLAB_BYTES
            ):
                yield count_block(batch.take(order[row_slice]), seen)

    content_hash = F.shiftrightunsigned(
        F.xxhash64("lang", "source", "text", F.spark_partition_id()), 2
    )
    return docs.select(
        "lang", "source", content_hash.alias("content"), "text"
    ).mapInArrow(count_partition, _PARTIAL_COUNTS_SCHEMA)


def _merged(
    batches: Iterator[pa.RecordBatch], min_documents: int
) -> Iterator[pa.RecordBatch]:
    """Merge partial counts by word in each batch. The last word carries over, so sorted input gives one row per word."""
    carryover = []
    for batch in filter(len, batches):
        rows = pa.concat_batches(
            [
                *carryover,
                batch.cast(pa.schema({"word": pa.string(), "tally": pa.binary()})),
            ]
        )
        encoded_words, (entries, sizes) = rows[
            "word"
        ].dictionary_encode(), unpack_records(rows["tally"], _ENTRY_DTYPE)
        word_indices = np.repeat(encoded_words.indices.to_numpy(), sizes)
        order = np.lexsort(
            [entries["document"], entries["source"], entries["lang"], word_indices]
        )
        merged = _build_partial_counts(
            encoded_words.dictionary,
            word_indices[order],
            entries.take(order),
            min_documents,
        )
        carryover = [merged[-1:]]
        yield merged[:-1]
    yield from carryover


def _tokenize_chunks(chunks: pa.RecordBatch, pattern: re.Pattern) -> pa.RecordBatch:
    """Tokenize distinct chunks and join each term to its chunk's partial counts."""
    texts = (
        chunk.decode(errors="replace")
        for chunk in chunks["word"].cast(pa.binary()).to_pylist()
    )
    terms = pa.array(map(pattern.findall, texts), pa.list_(pa.string()))
    return pa.record_batch(
        {
            "word": terms.flatten(),
            "tally": chunks["tally"].take(terms.value_parent_indices()),
        }
    )


def count_terms(docs: DataFrame, pattern: str, min_documents: int) -> DataFrame:
    """Count each ``term`` per ``lang`` and ``source``, keeping those in at least ``min_documents`` of the language.

    ``docs`` needs a ``text`` column and long-typed ``lang`` and ``source`` ids. Terms are the matches of ``pattern``
    after lowercasing ASCII letters. A match must not span whitespace.
    """

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = (
            _tokenize_chunks(chunks, re.compile(pattern))
            for chunks in _merged(batches, min_documents)
        )
        # Terms such as "https" occur in many distinct chunks, so pre-aggregate within each task before the shuffle.
        return _merged(terms, min_documents)

    def filter_frequent_terms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for terms in _merged(batches, min_documents):
            entries, sizes = unpack_records(terms["tally"], _ENTRY_DTYPE)
            is_frequent = entries["document"] == _MIN_DOCUMENTS_REACHED
            columns = {
                name: entries[name][is_frequent] for name in ("lang", "source", "count")
            }
            term_indices = np.repeat(np.arange(len(terms)), sizes)[is_frequent]
            yield pa.record_batch({**columns, "term": terms["word"].take(term_indices)})

    def shuffle_by_word(partial_counts: DataFrame) -> DataFrame:
        return partial_counts.repartition("word").sortWithinPartitions(
            F.xxhash64("word"), "word"
        )

    terms = shuffle_by_word(count_chunks(docs, min_documents)).mapInArrow(
        tokenize, _PARTIAL_COUNTS_SCHEMA
    )
    return shuffle_by_word(terms).mapInArrow(
        filter_frequent_terms, "lang long, source long, count long, term string"
    )
