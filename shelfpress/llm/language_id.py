"""Language identification using prediction by partial matching (PPM; Cleary and Witten, 1984; escape method C).

Each language has a context tree that stores next-byte counts for each byte context. A text is assigned to the
language whose static model gives it the shortest code length.

An n-gram is a byte and its preceding context, packed into an integer after a leading sentinel 1. So ``ngram >> 8``
is its context, and 1 is the empty context at the root.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfpress.llm.batches import (
    byte_lengths,
    find,
    lengths_to_offsets,
    segment_sums,
    share,
)
from shelfpress.llm.frames import with_struct_fields
from shelfpress.workspace import stage

UNDETERMINED = "und"
MAX_ORDER = 6
_SLAB_BYTES = 1 << 20
_BUCKETS_PER_DOUBLING = 8
_MIN_BYTES_PER_LANGUAGE = 1024
# Code lengths are summed in fixed point with this resolution, so totals do not depend on how rows are batched.
_BIT_UNIT = 2.0**-24


def _ngram_suffix(ngrams: np.ndarray, length: int) -> np.ndarray:
    sentinel = 1 << 8 * length
    return ngrams & (sentinel - 1) | sentinel


def _iter_ngrams(
    texts: pa.Array, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield, per chunk, the longest n-gram ending at each byte and the offsets of the texts within the chunk."""
    offsets = lengths_to_offsets(byte_lengths(texts))
    data = np.frombuffer(
        b"".join(
            [bytes(order), *texts.fill_null("").cast(pa.large_binary()).to_pylist()]
        ),
        np.uint8,
    )
    for start in range(0, offsets[-1], _SLAB_BYTES):
        size = min(_SLAB_BYTES, offsets[-1] - start)
        ngrams = np.ones(size, np.int64)
        for shift in range(order + 1):
            ngrams <<= 8
            ngrams |= data[start + shift : start + shift + size]
        # The first bytes of a text have shorter contexts.
        for length in range(order, 0, -1):
            positions = offsets[:-1] + length - 1 - start
            positions = positions[(positions >= 0) & (positions < size)]
            ngrams[positions] = _ngram_suffix(ngrams[positions], length)
        yield ngrams, np.clip(offsets - start, 0, size)


class ContextTree:
    """Static PPM statistics for one language. ``ngrams`` must include every shorter suffix of each n-gram."""

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray, order: int):
        sort_indices = np.argsort(ngrams)
        self.order = order
        self.grams = ngrams[sort_indices]
        self.counts = counts[sort_indices]
        self.contexts, context_starts, self.n_followers = np.unique(
            self.grams >> 8, return_index=True, return_counts=True
        )
        self.totals = np.add.reduceat(self.counts, context_starts)
        parent_counts = np.zeros_like(self.counts)
        for length in range(1, order + 1):
            is_child = self.grams >> 8 * (length + 1) == 1
            parent_counts[is_child] = self.counts[
                np.searchsorted(self.grams, _ngram_suffix(self.grams[is_child], length))
            ]
        # PPM exclusion: after an escape, bytes seen in this context are excluded from the next shorter context.
        self.ruled_out = np.add.reduceat(parent_counts, context_starts)

    def code_lengths(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the bits needed to encode the last byte of each n-gram, including escapes to shorter contexts."""
        bits = np.zeros(len(ngrams))
        excluded = np.zeros(len(ngrams))
        pending = np.ones(len(ngrams), bool)
        for length in range(self.order + 1, 0, -1):
            positions = np.flatnonzero(pending & (ngrams >= 1 << 8 * length))
            context_idx, context_found = find(
                self.contexts, _ngram_suffix(ngrams[positions], length) >> 8
            )
            positions = positions[context_found]
            context_idx = context_idx[context_found]
            ngram_idx, ngram_found = find(
                self.grams, _ngram_suffix(ngrams[positions], length)
            )
            escape_count = self.n_followers[context_idx]
            symbol_count = np.where(ngram_found, self.counts[ngram_idx], escape_count)
            bits[positions] += np.log2(
                (self.totals[context_idx] - excluded[positions] + escape_count)
                / symbol_count
            )
            excluded[positions] = self.ruled_out[context_idx]
            pending[positions[ngram_found]] = False
        bits[pending] += np.log2(max(256 - self.n_followers[0], 1))
        return bits


@dataclass(frozen=True)
class LanguageIdModel:
    """One ``ContextTree`` per language, sorted by language name."""

    trees: dict[str, ContextTree]
    order: int

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the code length in bits of each full text (rows) under each language (columns)."""
        total_costs = np.zeros((len(texts), len(self.trees)), np.int64)
        for ngrams, offsets in _iter_ngrams(texts, self.order):
            encoded = pc.dictionary_encode(pa.array(ngrams))
            unique_ngrams = encoded.dictionary.to_numpy()
            inverse = encoded.indices.to_numpy().astype(np.intp)
            for lang_idx, tree in enumerate(self.trees.values()):
                costs = np.rint(tree.code_lengths(unique_ngrams) / _BIT_UNIT).astype(
                    np.int64
                )
                total_costs[:, lang_idx] += segment_sums(costs[inverse], offsets)
        return total_costs * _BIT_UNIT


def count_ngrams(labelled_docs: DataFrame, order: int) -> DataFrame:
    """Count n-grams of 1 to ``order + 1`` bytes in ``text`` per language, returning ``lang``, ``gram``, ``count``."""

    def count_longest_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch["lang"].unique():
                for ngrams, _ in _iter_ngrams(
                    batch["text"].filter(pc.equal(batch["lang"], lang)), order
                ):
                    unique_ngrams, counts = np.unique(ngrams, return_counts=True)
                    yield pa.record_batch(
                        {
                            "lang": pa.repeat(lang, len(unique_ngrams)),
                            "gram": unique_ngrams,
                            "count": counts,
                        }
                    )

    def sum_counts(df: DataFrame) -> DataFrame:
        return df.groupBy("lang", "gram").agg(F.sum("count").alias("count"))

    longest_counts = sum_counts(
        labelled_docs.mapInArrow(
            count_longest_ngrams, "lang string, gram long, count long"
        )
    )
    sentinels = F.array(*(F.lit(1 << 8 * length) for length in range(1, order + 2)))
    ngram = F.col("gram")
    suffixes = F.transform(
        F.filter(sentinels, lambda sentinel: sentinel <= ngram),
        lambda sentinel: ngram % sentinel + sentinel,
    )
    return sum_counts(longest_counts.withColumn("gram", F.explode(suffixes)))


def stratified_sample(docs: DataFrame, sample_bytes: int) -> DataFrame:
    """Sample whole labelled texts up to roughly ``sample_bytes``, with an equal byte quota per language.

    Rows are hashed into buckets, each about 10% larger than the previous one. Buckets are selected in order until
    the language reaches its quota, so only a few hundred totals per language are shuffled.
    """
    bucket = F.floor(
        F.log2(F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 2) + 1)
        * _BUCKETS_PER_DOUBLING
    )
    labelled_docs = docs.select(
        F.col("lang").cast("string"), F.col("text").cast("string"), bucket.alias("lot")
    ).dropna()
    bucket_sizes = stage(
        labelled_docs.groupBy("lang", "lot").agg(
            F.sum(F.octet_length("text")).alias("n_bytes")
        )
    )
    if (
        n_languages := bucket_sizes.select("lang").distinct().count()
    ) * _MIN_BYTES_PER_LANGUAGE > sample_bytes:
        raise ValueError(
            f"{n_languages} languages need sample_bytes of at least {n_languages * _MIN_BYTES_PER_LANGUAGE}."
        )
    preceding_bytes = F.sum("n_bytes").over(
        Window.partitionBy("lang").orderBy("lot")
    ) - F.col("n_bytes")
    selected_buckets = bucket_sizes.withColumn("before", preceding_bytes).where(
        F.col("before") < sample_bytes / max(n_languages, 1)
    )
    cutoffs = F.broadcast(
        selected_buckets.groupBy("lang").agg(F.max("lot").alias("last"))
    )
    return (
        labelled_docs.join(cutoffs, "lang")
        .where(F.col("lot") <= F.col("last"))
        .select("lang", "text")
    )


def train_language_id_model(
    docs: DataFrame, order: int = 3, sample_bytes: int = 32 << 20
) -> LanguageIdModel:
    """Train a PPM model with contexts of up to ``order`` bytes on documents with non-null ``text`` and ``lang``.

    ``sample_bytes`` limits the ``stratified_sample`` used for training, and therefore the model size, since contexts
    are never pruned. Duplicate rows are counted each time, and empty input produces a model with no languages.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"The order must be between 0 and {MAX_ORDER}.")
    counts = count_ngrams(stratified_sample(docs, sample_bytes), order).toArrow()
    trees = {}
    for lang in sorted(counts["lang"].unique().to_pylist()):
        lang_counts = counts.filter(pc.equal(counts["lang"], lang))
        trees[lang] = ContextTree(
            lang_counts["gram"].to_numpy(), lang_counts["count"].to_numpy(), order
        )
    return LanguageIdModel(trees, order)


def identify_languages(
    docs: DataFrame,
    model: LanguageIdModel,
    min_score: float = 0.6,
    max_bits_per_byte: float = 8.0,
) -> DataFrame:
    """Add ``lang_pred``, ``score``, ``bits_per_byte`` and ``accepted`` to each row, based only on its full ``text``.

    ``score`` is the posterior probability of the best language under a uniform prior; ties are broken by language
    name. A text is ``accepted`` if it reaches ``min_score`` and encodes in at most ``max_bits_per_byte``, since a
    text that no context tree can compress is not in any of the model's languages.

    Text that is null, empty or contains no letters is labelled ``und`` with score 0 and is not accepted. A model
    with no languages labels every text ``und`` and accepts those containing a letter. Duplicate rows get identical
    results, and empty input produces empty output. Other columns pass through unless an output column replaces them.
    """
    broadcast_model = share(docs.sparkSession, model)

    @F.arrow_udf(
        "lang_pred string, score double, bits_per_byte double, accepted boolean"
    )
    def identify(texts: pa.Array, has_letter: pa.Array) -> pa.Array:
        languages = list(broadcast_model.value.trees)
        letter_mask = has_letter.to_numpy(zero_copy_only=False)
        best_idx = np.full(len(texts), len(languages))
        score = np.zeros(len(texts))
        bits_per_byte = np.full(len(texts), np.nan)
        accepted = letter_mask
        if languages:
            texts = texts.filter(has_letter)
            bits = broadcast_model.value.code_lengths(texts)
            min_bits = bits.min(axis=1)
            best_idx[letter_mask] = bits.argmin(axis=1)
            score[letter_mask] = 1 / np.exp2(min_bits[:, None] - bits).sum(axis=1)
            bits_per_byte[letter_mask] = min_bits / byte_lengths(texts)
            accepted = (score >= min_score) & (bits_per_byte <= max_bits_per_byte)
        columns = [
            pa.array([*languages, UNDETERMINED]).take(best_idx),
            score,
            pa.array(bits_per_byte, from_pandas=True),
            accepted,
        ]
        return pa.StructArray.from_arrays(
            columns, ["lang_pred", "score", "bits_per_byte", "accepted"]
        )

    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return with_struct_fields(docs, identify(text, text.rlike(r"\p{L}")))
