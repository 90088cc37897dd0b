"""Score whole documents with a GRU language model trained on the full corpus.

A text is tokenized into ASCII-lowercased words followed by one end token. The most frequent words each have a
dedicated network symbol. All other words are hashed by suffix into shared symbols, whose probability is split in
proportion to exact word counts with add-one smoothing. Every corpus word therefore has its own probability, and
unseen words have a nonzero one.

Word counts stay in a Spark table. A bounded vocabulary of the most frequent words is broadcast to the tasks, which
keeps those words out of every shuffle; all other words are looked up with a join. Shards are trained in parallel and
their weights are averaged.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfpress.llm import gru
from shelfpress.llm.batches import (
    to_list_array,
    byte_lengths,
    lengths_to_offsets,
    segment_sums,
    share,
    chunk_slices,
    split_words,
)
from shelfpress.llm.frames import MaterializedTextStats, top_by_count
from shelfpress.workspace import stage

# Words are never empty, so the empty string can serve as the end-of-text token in the counts.
END_TOKEN = ""
_SLAB_BYTES = 8 << 20
_ROUND_GROWTH_FACTOR = 6
# Longer words always go through the join, regardless of frequency, to bound the vocabulary's size in bytes.
_MAX_VOCAB_WORD_BYTES = 64


@dataclass(frozen=True)
class TrainingConfig:
    """Model and training hyperparameters.

    The network has ``classes * class_width`` symbols, a quarter of which are suffix buckets. Backpropagation is
    truncated to ``window`` tokens. Each task trains on about ``shard_tokens`` tokens and holds the counts of up to
    ``head_words`` words; ``head_words`` does not affect the results.
    """

    hidden: int = 24
    classes: int = 64
    class_width: int = 64
    window: int = 16
    rate: float = 0.02
    epochs: int = 1
    shard_tokens: int = 2_000_000
    head_words: int = 1 << 18
    seed: int = 0

    def __post_init__(self):
        if not 4 <= self.classes * self.class_width <= 1 << 16:
            raise ValueError("The network needs between 4 and 65,536 symbols.")


@dataclass(frozen=True)
class Vocabulary:
    """The end token followed by the top words by descending count. The first ``n_own`` have dedicated symbols."""

    words: pa.Array
    counts: np.ndarray
    n_own: int
    n_symbols: int

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's symbol and its vocabulary index, which is -1 for out-of-vocabulary words."""
        indices = pc.index_in(words, value_set=self.words).fill_null(-1).to_numpy()
        uses_suffix = (indices < 0) | (indices >= self.n_own)
        padded = pc.binary_replace_slice(
            words.filter(pa.array(uses_suffix)).cast(pa.binary()), 0, 0, b"   "
        )
        suffixes = (
            pc.binary_slice(padded, -4).cast(pa.binary(4)).view(pa.uint32()).to_numpy()
            >> 8
        )
        symbols = indices.astype(np.uint16)
        symbols[uses_suffix] = self.n_own + (suffixes * np.uint32(0x9E3779B1) >> 12) % (
            self.n_symbols - self.n_own
        )
        return symbols, indices

    def read(self, texts: pa.Array) -> Iterator[pa.RecordBatch]:
        """Tokenize and encode texts, yielding batches with one row per text.

        Each row has the text's ``symbols``, ``n_tokens`` and out-of-vocabulary words (``rare``). ``n_known`` and
        ``log_counts`` cover only the in-vocabulary tokens.
        """
        for rows in chunk_slices(byte_lengths(texts), _SLAB_BYTES):
            words, n_words = split_words(pc.ascii_lower(texts[rows].cast(pa.string())))
            symbols, indices = self.look_up(words)
            offsets = lengths_to_offsets(n_words)
            log_counts = np.log10(np.append(self.counts, 0) + 1.0)
            n_rare = segment_sums(indices < 0, offsets)
            text_indices = np.repeat(np.arange(len(n_words)), n_words)
            yield pa.record_batch(
                {
                    "symbols": to_list_array(
                        np.insert(symbols, offsets[1:], gru.END_SYMBOL), n_words + 1
                    ),
                    "rare": to_list_array(words.filter(pa.array(indices < 0)), n_rare),
                    "n_tokens": n_words + 1,
                    "n_known": n_words - n_rare + int(self.counts[gru.END_SYMBOL] > 0),
                    "log_counts": np.bincount(
                        text_indices, log_counts[indices], len(n_words)
                    )
                    + log_counts[gru.END_SYMBOL],
                }
            )


@dataclass(frozen=True)
class LanguageModel:
    """A trained language model.

    ``counts`` holds the ``count`` of every training ``word``, and ``masses`` the total smoothed count per symbol.
    """

    counts: DataFrame
    n_tokens: int
    n_distinct: int
    lexicon: Vocabulary
    masses: np.ndarray
    weights: gru.Weights


def count_words(docs: DataFrame) -> DataFrame:
    """Return the exact ``count`` of every ``word``, including the end token."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch({"word": [END_TOKEN], "count": [len(batch)]})
            for rows in chunk_slices(byte_lengths(batch["text"]), 2 * _SLAB_BYTES):
                words, _ = split_words(pc.ascii_lower(batch["text"][rows]))
                yield pa.record_batch(
                    words.value_counts().flatten(), names=["word", "count"]
                )

    partial_counts = docs.select(F.col("text").cast("string").alias("text")).mapInArrow(
        count_partition, "word string, count long"
    )
    return partial_counts.groupBy("word").agg(F.sum("count").alias("count"))


def _build_vocabulary(
    counts: DataFrame, n_end_tokens: int, config: TrainingConfig
) -> Vocabulary:
    n_symbols = config.classes * config.class_width
    n_dedicated = n_symbols * 3 // 4
    eligible_words = counts.filter(
        F.octet_length("word").between(1, _MAX_VOCAB_WORD_BYTES)
    )
    dedicated_words = eligible_words.orderBy(F.desc("count"), "word").limit(
        n_dedicated - 1
    )
    top_words = pa.concat_tables(
        [
            dedicated_words.toArrow(),
            top_by_count(eligible_words, config.head_words).toArrow(),
        ]
    )
    top_words = (
        top_words.group_by(top_words.column_names)
        .aggregate([])
        .sort_by([("count", "descending"), ("word", "ascending")])
    )
    return Vocabulary(
        pa.concat_arrays(
            [
                pa.array([END_TOKEN]),
                top_words["word"].cast(pa.string()).combine_chunks(),
            ]
        ),
        np.append(n_end_tokens, top_words["count"].to_numpy()),
        min(n_dedicated, len(top_words) + 1),
        n_symbols,
    )


def _symbol_masses(counts: DataFrame, vocab: Vocabulary) -> np.ndarray:
    """Sum the add-one smoothed word counts per symbol. Each suffix bucket gets one extra count for unseen words."""
    broadcast_vocab = share(counts.sparkSession, vocab)

    @F.arrow_udf("int")
    def look_up_symbols(words: pa.Array) -> pa.Array:
        full_vocab = broadcast_vocab.value
        dedicated_vocab = Vocabulary(
            full_vocab.words[: full_vocab.n_own],
            full_vocab.counts,
            full_vocab.n_own,
            full_vocab.n_symbols,
        )
        return pa.array(
            dedicated_vocab.look_up(words.cast(pa.string()))[0].astype(np.int32)
        )

    totals = (
        counts.groupBy(look_up_symbols("word").alias("symbol"))
        .agg(F.sum(F.col("count") + 1).alias("mass"))
        .toArrow()
    )
    masses = (np.arange(vocab.n_symbols) >= vocab.n_own).astype(np.float64)
    masses[totals["symbol"].to_numpy()] += totals["mass"].to_numpy()
    return np.maximum(masses, 1)


def _flatten_symbols(symbol_lists: pa.ChunkedArray) -> np.ndarray:
    return symbol_lists.combine_chunks().flatten().to_numpy()


def _encode_documents(
    docs: DataFrame, vocab: Vocabulary, n_shards: int, seed: int
) -> DataFrame:
    """Encode each text as packed ``symbols``, with its training ``shard`` and a random sort key (``draw``)."""
    broadcast_vocab = share(docs.sparkSession, vocab)

    @F.arrow_udf("binary")
    def encode_texts(texts: pa.Array) -> pa.Array:
        sequences = (
            row
            for batch in broadcast_vocab.value.read(texts)
            for row in batch["symbols"].to_numpy(zero_copy_only=False)
        )
        return pa.array([symbols.tobytes() for symbols in sequences], pa.binary())

    sort_key = F.xxhash64("doc_id", "text", F.lit(seed))
    encoded = docs.select(
        sort_key.alias("draw"),
        encode_texts(F.col("text").cast("string")).alias("symbols"),
    )
    return encoded.withColumn("shard", F.pmod("draw", F.lit(n_shards)))


def _train_and_average(
    shards: DataFrame, weights: gru.Weights, config: TrainingConfig
) -> gru.Weights:
    """Train each shard from the same initial weights and average the results, weighted by shard size."""
    broadcast_weights = share(shards.sparkSession, weights)

    def train_shard(shard: pa.Table) -> pa.Table:
        symbols = np.frombuffer(
            b"".join(shard.sort_by("draw")["symbols"].to_pylist()), np.uint16
        )
        fitted = gru.fit(broadcast_weights.value, symbols, config.window, config.rate)
        flat_weights = np.concatenate(
            [values.ravel() for values in fitted.values()], dtype=np.float64
        )
        return pa.table(
            {
                "place": np.arange(len(flat_weights)),
                "value": flat_weights,
                "size": np.full(len(flat_weights), len(symbols)),
            }
        )

    shard_weights = shards.groupBy("shard").applyInArrow(
        train_shard, "place long, value double, size long"
    )
    weighted_mean = F.sum(F.col("value") * F.col("size")) / F.sum("size")
    averaged = (
        shard_weights.groupBy("place")
        .agg(weighted_mean.alias("value"))
        .toArrow()
        .sort_by("place")["value"]
        .to_numpy()
    )
    if not len(averaged):
        return weights
    parts = np.split(
        averaged.astype(np.float32),
        np.cumsum([values.size for values in weights.values()])[:-1],
    )
    return {
        name: part.reshape(values.shape)
        for (name, values), part in zip(weights.items(), parts)
    }


def train_language_model(
    docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Count words and train the model on every token in ``text``, treating null as empty.

    Shards are trained in rounds. Each round has six times as many shards as the previous one and starts from its
    averaged weights, so early rounds take many steps quickly and a corpus of any size needs few rounds. Duplicate
    rows (same ``doc_id`` and ``text``) all contribute to the word counts, but the network trains on them only once
    per epoch. Empty input yields an untrained model.
    """
    counts = stage(count_words(docs))
    end_token_count = F.sum(F.when(F.col("word") == END_TOKEN, F.col("count")))
    n_tokens, n_distinct, n_end_tokens = (
        total or 0
        for total in counts.agg(F.sum("count"), F.count("*"), end_token_count).first()
    )
    vocab = _build_vocabulary(counts, n_end_tokens, config)
    masses = _symbol_masses(counts, vocab)
    weights = gru.init_weights(
        masses.reshape(config.classes, -1), config.hidden, config.seed
    )

    n_shards = max(math.ceil(n_tokens / config.shard_tokens), 1)
    encoded = stage(_encode_documents(docs, vocab, n_shards, config.seed))
    for _ in range(config.epochs):
        start_shard = 0
        while start_shard < n_shards:
            round_df = encoded.filter(
                F.col("shard").between(start_shard, start_shard * _ROUND_GROWTH_FACTOR)
            )
            weights = _train_and_average(round_df.distinct(), weights, config)
            start_shard = start_shard * _ROUND_GROWTH_FACTOR + 1
    return LanguageModel(counts, n_tokens, n_distinct, vocab, masses, weights)


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return every row with ``text`` dropped and the log10 probability of the full text added.

    ``score`` comes from the network and ``base_score`` from a unigram baseline with add-one smoothing; their
    difference is the gain from context. ``n_tokens`` counts the words plus the end token, ``n_known`` counts the
    tokens seen in training, and ``train_tokens`` is the total number of training tokens.

    A null or empty text is scored as the end token alone. Long texts are processed in windows, without truncation.
    Duplicate rows are preserved, and empty input yields an empty result. Other columns pass through unless their
    names collide with an output column.
    """
    broadcast_model = share(
        docs.sparkSession, (model.lexicon, np.log10(model.masses), model.weights)
    )

    @F.arrow_udf(
        "rare array<string>, n_tokens long, n_known long, log_counts double, log_unit double"
    )
    def compute_text_stats(texts: pa.Array) -> pa.Array:
        vocab, log_masses, weights = broadcast_model.value
        encoded = pa.Table.from_batches(vocab.read(texts))
        symbols = _flatten_symbols(encoded["symbols"])
        lengths = encoded["n_tokens"].to_numpy()
        # Log probability of the text if every word had a smoothed count of one.
        log_unit = gru.log_likelihoods(weights, symbols, lengths) / math.log(10)
        log_unit -= np.add.reduceat(
            log_masses[symbols], lengths_to_offsets(lengths)[:-1]
        )
        return (
            encoded.drop_columns("symbols")
            .append_column("log_unit", [log_unit])
            .to_struct_array()
            .combine_chunks()
        )

    text_stats = MaterializedTextStats(
        docs, compute_text_stats(F.col("text").cast("string"))
    )
    rare_counts = text_stats.rows.select("key", F.explode("rare").alias("word")).join(
        model.counts, "word"
    )
    rare_terms = rare_counts.select(
        "key", F.lit(1), F.log10(F.col("count") + 1), F.lit(0.0)
    )
    doc_terms = text_stats.rows.select(
        "key", "n_known", "log_counts", "log_unit", "n_tokens"
    )
    log_total = math.log10(model.n_tokens + model.n_distinct + 1)
    scores = (
        doc_terms.union(rare_terms.withColumn("n_tokens", F.lit(0)))
        .groupBy("key")
        .agg(
            F.sum("n_known").alias("n_known"),
            F.lit(model.n_tokens).cast("long").alias("train_tokens"),
            (F.sum("log_counts") - F.sum("n_tokens") * log_total).alias("base_score"),
            (F.sum("log_counts") + F.sum("log_unit")).alias("score"),
        )
    )
    return text_stats.report(["n_tokens"], scores)
