"""Detect licence notices with an exact set-similarity join (Xiao, Wang, Lin and Yu, 2008), using only native Spark.

Tokens are word bigrams. For each template size, a text is split into overlapping blocks so that every passage of
that size is fully contained in one block, regardless of line breaks. A block matches a template of its size if it
contains a given fraction of the template's tokens.

Prefix filtering orders tokens by ascending corpus frequency. A matching pair must share a token in the prefixes of
both sets, so a block of common words generates no candidates.
"""

from __future__ import annotations

import json
import math
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfpress.llm.frames import MaterializedTextStats
from shelfpress.llm.license_notices import LICENSE_PHRASES, LICENSE_TEMPLATES
from shelfpress.llm.text import ascii_lower, indices, let, extract_words
from shelfpress.workspace import stage

# A word is a run of digits, lowercase ASCII letters and non-ASCII characters. Separators are listed individually
# because Java's regex engine uses a lookup table for single characters but tests ranges sequentially.
_SEPARATORS = (
    code for code in range(128) if not (chr(code).isdigit() or chr(code).islower())
)
WORD_PATTERN = "[^" + "".join(rf"\x{code:02X}" for code in _SEPARATORS) + "]+"
# Templates are broadcast to every task, so their total word count is capped.
MAX_TEMPLATE_WORDS = 50_000

LabelledTexts = Sequence[tuple[str, str]]


def _words(text: str) -> list[str]:
    return re.findall(WORD_PATTERN, text.encode().lower().decode())


class TemplateSet:
    """Templates as token sets, each with the minimum overlap a block needs to reach ``threshold``.

    A template's ``stride`` is its word count, rounded up to a power of two.
    """

    def __init__(self, templates: LabelledTexts, threshold: float):
        template_words = [_words(text) for _, text in templates]
        if not 0 < threshold <= 1:
            raise ValueError("The threshold must be above 0 and at most 1.")
        if (
            min(map(len, template_words), default=0) < 2
            or sum(map(len, template_words)) > MAX_TEMPLATE_WORDS
        ):
            raise ValueError(
                f"Templates need two words or more, and at most {MAX_TEMPLATE_WORDS} in all."
            )
        tokens = [
            sorted({" ".join(bigram) for bigram in zip(words, words[1:])})
            for words in template_words
        ]
        self.rows = [
            {
                "template": template_id,
                "label": label,
                "tokens": tokens[template_id],
                "need": math.ceil(round(threshold * len(tokens[template_id]), 9)),
                "stride": 1 << (len(template_words[template_id]) - 1).bit_length(),
            }
            for template_id, (label, _) in enumerate(templates)
        ]
        self.vocabulary = sorted(set().union(*tokens))

    def tokens(self, spark: SparkSession) -> DataFrame:
        schema = "array<struct<template: int, label: string, tokens: array<string>, need: int, stride: int>>"
        templates_df = spark.range(1, numPartitions=1).select(
            F.inline(F.from_json(F.lit(json.dumps(self.rows)), schema))
        )
        return templates_df.select(
            "template", "label", "need", "stride", F.explode("tokens").alias("token")
        )


def match_blocks(occurrences: DataFrame, templates: TemplateSet) -> DataFrame:
    """Return each matching block as ``key``, ``template``, ``first_word``, ``label`` and ``containment``.

    ``occurrences`` contains a document ``key``, a ``token`` from any template, and its starting word offset ``at``.
    Block ``b`` contains the tokens that start in strides ``b`` and ``b + 1``.
    """
    template_tokens = templates.tokens(occurrences.sparkSession)
    token_counts = (
        occurrences.select("token")
        .union(template_tokens.select("token"))
        .groupBy("token")
        .count()
    )
    frequency_rank = F.row_number().over(Window.orderBy("count", "token"))
    token_ranks = F.broadcast(
        stage(token_counts.select("token", frequency_rank.alias("rank")))
    )

    def explode_prefix(
        token_sets: DataFrame, tokens_col: str, min_overlap: Column, position_col: str
    ) -> DataFrame:
        prefix = F.slice(
            tokens_col, 1, F.greatest(F.size(tokens_col) - min_overlap + 1, F.lit(0))
        )
        return token_sets.select("*", F.posexplode(prefix).alias(position_col, "rank"))

    sorted_ranks = F.sort_array(F.collect_set("rank"))
    min_overlap = F.col("need")
    template_sets = (
        template_tokens.join(token_ranks, "token")
        .groupBy("template", "label", "need", "stride")
        .agg(sorted_ranks.alias("wants"))
    )
    stride_min_overlap = (
        F.min("need").over(Window.partitionBy("stride")).alias("least_need")
    )
    token_strides = F.broadcast(
        template_tokens.select("token", "stride", stride_min_overlap)
        .distinct()
        .join(token_ranks, "token")
    )
    stride_idx = F.floor(F.col("at") / F.col("stride"))
    block_tokens = occurrences.join(token_strides, "token").withColumn(
        "block", F.explode(F.array(stride_idx - 1, stride_idx))
    )
    blocks = (
        block_tokens.filter("block >= 0")
        .groupBy("key", "stride", "least_need", "block")
        .agg(sorted_ranks.alias("has"))
    )

    postings = F.broadcast(
        explode_prefix(template_sets, "wants", min_overlap, "wanted_at")
    )
    prefix_matches = explode_prefix(
        blocks, "has", F.col("least_need"), "found_at"
    ).join(postings, ["rank", "stride"])
    length_filter = F.size("has") >= min_overlap
    positional_filter = (
        F.least(F.size("wants") - F.col("wanted_at"), F.size("has") - F.col("found_at"))
        >= min_overlap
    )
    candidates = prefix_matches.filter(length_filter & positional_filter)
    shared_tokens = F.array_intersect("wants", "has")
    # Emit each pair only for its rarest shared token to avoid duplicates.
    matches = candidates.filter(
        (F.size(shared_tokens) >= min_overlap)
        & (F.array_min(shared_tokens) == F.col("rank"))
    )
    first_word = F.col("block") * F.col("stride")
    containment = F.size(shared_tokens) / F.size("wants")
    return matches.select(
        "key",
        "template",
        first_word.alias("first_word"),
        "label",
        containment.alias("containment"),
    )


def _scan_words(
    words: Column, phrases: LabelledTexts, vocabulary: Sequence[str]
) -> Column:
    """Find phrase positions (``places``) and template ``tokens`` in a single pass over a text's words."""
    tokenized_phrases = [(label, _words(phrase)) for label, phrase in phrases]
    first_words = sorted(
        {token.split(" ")[0] for token in vocabulary}
        | {phrase_words[0] for _, phrase_words in tokenized_phrases}
    )

    def ngram_at(pos: Column, length: int) -> Column:
        return F.array_join(F.slice(words, pos + 1, length), " ")

    def find_phrase(starts: Column, label: str, phrase_words: list[str]) -> Column:
        positions = F.filter(
            starts,
            lambda pos: (words[pos] == phrase_words[0])
            & (ngram_at(pos, len(phrase_words)) == " ".join(phrase_words)),
        )
        return F.transform(
            positions,
            lambda pos: F.struct(
                pos.cast("long").alias("at"), F.lit(label).alias("label")
            ),
        )

    def build_result(starts: Column) -> Column:
        empty_array = F.array().cast("array<struct<at: long, label: string>>")
        bigrams = F.transform(
            starts,
            lambda pos: F.struct(pos.alias("at"), ngram_at(pos, 2).alias("token")),
        )
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.concat(
                empty_array,
                *(
                    find_phrase(starts, label, phrase_words)
                    for label, phrase_words in tokenized_phrases
                ),
            ).alias("places"),
            F.filter(bigrams, lambda bigram: bigram["token"].isin(vocabulary)).alias(
                "tokens"
            ),
        )

    return let(
        F.filter(indices(F.size(words)), lambda pos: words[pos].isin(first_words)),
        build_result,
    )


def scan_licenses(
    docs: DataFrame,
    templates: LabelledTexts = LICENSE_TEMPLATES,
    phrases: LabelledTexts = LICENSE_PHRASES,
    threshold: float = 0.8,
) -> DataFrame:
    """Detect licences named or quoted anywhere in ``text``, returning every row with ``text`` replaced by:

    * ``n_words``, the word count; ``n_base``, the number of phrase matches; and ``first_word`` and ``last_word``,
      the 0-based word offsets of the first and last phrase match, or null if there are none;
    * ``base_labels`` from phrases and ``labels`` from phrases and templates: distinct, sorted and comma-separated;
    * ``score``, the highest containment of any matching template, or 0; and all ``matches``, each with the
      ``first_word`` of its block, its ``label`` and its ``containment``.

    Null or empty text has no words and no labels. Tied templates are all reported. Duplicate rows are preserved,
    and empty input produces empty output. Other columns pass through unless an output column replaces them.
    """
    template_set = TemplateSet(templates, threshold)
    words = extract_words(ascii_lower(F.col("text")), WORD_PATTERN)
    text_stats = MaterializedTextStats(
        docs,
        let(
            words,
            lambda doc_words: _scan_words(doc_words, phrases, template_set.vocabulary),
        ),
    )
    match = F.struct("first_word", "label", "containment")
    block_matches = match_blocks(
        text_stats.rows.select("key", F.inline("tokens")), template_set
    )
    doc_matches = block_matches.groupBy("key").agg(
        F.sort_array(F.collect_list(match)).alias("matches")
    )

    def format_labels(labels: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(labels)), ",")

    joined = text_stats.rows.select("key", "places").join(doc_matches, "key", "left")
    results = joined.withColumn("matches", F.coalesce("matches", F.array())).select(
        "key",
        F.size("places").cast("long").alias("n_base"),
        F.array_min("places.at").alias("first_word"),
        F.array_max("places.at").alias("last_word"),
        format_labels(F.col("places.label")).alias("base_labels"),
        format_labels(F.concat("places.label", "matches.label")).alias("labels"),
        F.coalesce(F.array_max("matches.containment"), F.lit(0.0)).alias("score"),
        "matches",
    )
    return text_stats.report(["n_words"], results)
