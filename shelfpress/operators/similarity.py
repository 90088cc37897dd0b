"""Exact similarity joins that avoid an all-pairs comparison.

Both joins use filter-and-verify: each row gets a few signatures such that every matching pair shares at least one,
an equi-join on the signatures generates candidates, and these are then verified. That join shuffles only hashes.
"""

from __future__ import annotations

import json
from fractions import Fraction
from itertools import combinations, pairwise, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfpress.operators.lookup import salted_join, salted_payload_join
from shelfpress.session import get_shuffle_partitions
from shelfpress.workspace import materialize, stage

MAX_EDITS = 2
N_SEGMENTS = 8
# Signatures shared by more texts than this are split further. Below it, pairing is cheaper than splitting.
CROWD = 1000


def _ceil_times(count: Column, share: Fraction) -> Column:
    return F.floor(
        (count * share.numerator + share.denominator - 1) / share.denominator
    ).cast("int")


def _min_overlap(n_words: Column, threshold: Fraction) -> Column:
    """Return the minimum number of words a set must share with a similar set of equal or greater size."""
    return _ceil_times(n_words, 2 * threshold / (1 + threshold))


def _signature_width(n_words: Column, threshold: Fraction) -> Column:
    """Return the number of words per signature: the minimum overlap, or fewer for long texts to limit combinations."""
    short_text_width = F.when(n_words <= 11, _min_overlap(n_words, threshold))
    return short_text_width.when(n_words <= 16, 4).when(n_words <= 64, 2).otherwise(1)


def _word_signatures(words: Column, width: Column, max_unshared: Column) -> Column:
    """Hash every combination of ``width`` words from the first ``width + max_unshared`` words."""

    def build_combo(digest: Column, next_index: Column) -> Column:
        return F.struct(digest.alias("digest"), next_index.alias("next"))

    def extend_combos(combos: Column, n_selected: Column) -> Column:
        def append_word(combo: Column) -> Column:
            indices = F.sequence(combo["next"], max_unshared + n_selected)
            return F.transform(
                indices,
                lambda i: build_combo(
                    F.xxhash64(combo["digest"], F.get(words, i)), i + 1
                ),
            )

        return F.flatten(F.transform(combos, append_word))

    initial_combos = F.array(build_combo(F.lit(0).cast("long"), F.lit(0)))
    return F.aggregate(F.sequence(F.lit(0), width - 1), initial_combos, extend_combos)[
        "digest"
    ]


def find_similar_word_sets(word_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return all cross-owner pairs (``set_a``, ``set_b``, ``jaccard``) with a Jaccard index of at least ``threshold``.

    ``word_sets`` must have a unique ``set_id``, an ``owner`` and distinct ``words``. Uses prefix filtering: with
    words sorted by ascending frequency, two sets that each lack at most ``d`` of the other's words have their first
    ``k`` shared words within their first ``k + d``. For short texts, ``k`` is high enough to make false positives rare.
    """
    if not Fraction(2, 3) <= threshold <= 1:
        raise ValueError(
            "The threshold must be from 2/3 to 1; a lower one needs too many signatures."
        )
    tokens = word_sets.select("set_id", "owner", F.explode("words").alias("word"))
    tokens_with_counts = salted_join(
        tokens,
        tokens.groupBy("word").count(),
        ["word"],
        spread_by=["set_id"],
        how="inner",
    )
    words_by_frequency = F.sort_array(F.collect_list(F.struct("count", "word")))["word"]
    sorted_sets = materialize(
        tokens_with_counts.groupBy("set_id", "owner").agg(
            words_by_frequency.alias("words")
        )
    )

    def explode_signatures(
        df: DataFrame, side: str, width: Column, n_shared: Column
    ) -> DataFrame:
        signatures = F.explode(
            _word_signatures(F.col("words"), width, F.size("words") - n_shared)
        )
        column_names = (f"set_{side}", f"owner_{side}", f"size_{side}", "signature")
        return df.select("set_id", "owner", F.size("words"), signatures).toDF(
            *column_names
        )

    # ``a`` is the smaller set of a pair. It can have fewer unshared words, and its size sets the signature width.
    size = F.size("words")
    signatures_a = explode_signatures(
        sorted_sets,
        "a",
        _signature_width(size, threshold),
        _min_overlap(size, threshold),
    )
    min_match_size = _ceil_times(size, threshold)
    widths = F.transform(
        F.sequence(min_match_size, size),
        lambda match_size: _signature_width(match_size, threshold),
    )
    sets_by_width = sorted_sets.withColumn("width", F.explode(F.array_distinct(widths)))
    signatures_b = explode_signatures(
        sets_by_width, "b", F.col("width"), F.greatest("width", min_match_size)
    )

    # Join to each signature's distinct owners first, so that same-owner pairs are never generated.
    signature_owners = signatures_a.select("signature", "owner_a").distinct()
    owner_matches = salted_join(
        signatures_b, signature_owners, ["signature"], spread_by=["set_b"], how="inner"
    )
    cross_owner_matches = materialize(
        owner_matches.filter(F.col("owner_a") != F.col("owner_b"))
    )
    candidates = (
        salted_join(
            cross_owner_matches,
            signatures_a,
            ["signature", "owner_a"],
            spread_by=["set_b"],
            how="inner",
        )
        .filter(F.struct("size_a", "set_a") < F.struct("size_b", "set_b"))
        .filter(F.col("size_a") >= _ceil_times(F.col("size_b"), threshold))
        .select("set_a", "set_b")
        .distinct()
    )
    words = sorted_sets.drop("owner")
    pairs = candidates.join(words.toDF("set_a", "a"), "set_a").join(
        words.toDF("set_b", "b"), "set_b"
    )
    intersection_size = F.size(F.array_intersect("a", "b"))
    union_size = F.size(F.array_union("a", "b"))
    similar_pairs = pairs.filter(
        intersection_size * threshold.denominator >= union_size * threshold.numerator
    )
    return similar_pairs.select(
        "set_a", "set_b", (intersection_size / union_size).alias("jaccard")
    )


def _edit_patterns(edited: bool) -> list[dict[str, int]]:
    """Enumerate all segment pairs and, for ``edited`` text, the length changes that two edits can cause in each."""
    patterns = []
    for first, second in combinations(range(N_SEGMENTS), 2):
        length_deltas = list(product((-1, 0, 1), repeat=2)) if edited else [(0, 0)]
        # Both edits may fall in the same segment. Pairing it with one adjacent segment covers that case.
        if edited and second == first + 1:
            length_deltas += [(-2, 0), (2, 0)] + [(0, -2), (0, 2)] * (
                second == N_SEGMENTS - 1
            )
        patterns += [
            {"first": first, "second": second, "grown_1": delta_1, "grown_2": delta_2}
            for delta_1, delta_2 in length_deltas
        ]
    return patterns


def _text_signatures(texts: DataFrame, edited: bool) -> DataFrame:
    """For each edit pattern, hash all but two segments of ``text`` into ``signature``; those two become the new ``text``."""
    schema = "array<struct<first: int, second: int, grown_1: int, grown_2: int>>"
    patterns = F.from_json(F.lit(json.dumps(_edit_patterns(edited))), schema)
    first, second = F.col("first"), F.col("second")
    first_shift = F.col("grown_1")
    total_shift = F.col("grown_1") + F.col("grown_2")
    unedited_length = F.col("length") - total_shift

    def get_offset(segment: Column) -> Column:
        return F.floor(segment * unedited_length / N_SEGMENTS)

    boundaries = [
        get_offset(first),
        get_offset(first + 1) + first_shift,
        get_offset(second) + first_shift,
        get_offset(second + 1) + total_shift,
    ]
    substrings = [
        F.substr("text", start + 1, end - start)
        for start, end in pairwise([F.lit(0), *boundaries, F.col("length")])
    ]
    return (
        texts.select("*", F.length("text").cast("long").alias("length"))
        .select("*", F.inline(patterns))
        .select(
            "key",
            F.xxhash64(
                "signature", unedited_length, first, second, *substrings[::2]
            ).alias("signature"),
            F.concat(*substrings[1::2]).alias("text"),
        )
    )


def _candidate_text_pairs(probes: DataFrame, targets: DataFrame) -> DataFrame:
    """Return the ``left_key`` and ``right_key`` of text pairs that share a signature.

    Templated texts may differ only in a short substring, which makes their shared signature a hot key. For hot
    signatures, the search recurses on just that substring until it is too short to distinguish the texts.
    """
    probes = _text_signatures(probes, edited=True)
    targets = _text_signatures(targets, edited=False)
    signature_counts = (
        targets.filter(F.length("text") > MAX_EDITS).groupBy("signature").count()
    )
    hot_signatures = stage(
        signature_counts.filter(F.col("count") > CROWD).select("signature")
    )

    target_keys = targets.join(hot_signatures, "signature", "left_anti").select(
        "signature", F.col("key").alias("right_key")
    )
    # Salt the join: the probe side can be skewed too, and some signatures cannot be split any further.
    probe_keys = probes.select("signature", F.col("key").alias("left_key"))
    candidates = salted_payload_join(
        probe_keys,
        target_keys.hint("shuffle_merge"),
        ["signature"],
        spread_by=["left_key"],
    )
    if hot_signatures.isEmpty():
        return candidates.drop("signature")
    probes, targets = (
        materialize(side.join(hot_signatures, "signature", "left_semi"))
        for side in (probes, targets)
    )
    return candidates.drop("signature").union(_candidate_text_pairs(probes, targets))


def fuzzy_join_texts(
    left: DataFrame, left_text: str, right: DataFrame, right_text: str
) -> DataFrame:
    """Join rows whose lowercased texts have a Levenshtein distance of at most two, adding the ``distance``.

    Two edits affect at most two of a text's segments, so the rest are unchanged apart from their offsets. A signature
    is a hash of those remaining segments. ``left`` is expanded for every possible shift, so it should be the smaller side.
    """
    lower_left = F.lower(left_text)
    lower_right = F.lower(right_text)

    def prepare_texts(df: DataFrame, text: Column) -> DataFrame:
        # Each text explodes into many signatures, so even a small input benefits from all shuffle partitions.
        texts = (
            df.select(text.alias("text"))
            .distinct()
            .repartition(get_shuffle_partitions(df.sparkSession))
        )
        return texts.withColumns({"key": F.xxhash64("text"), "signature": F.lit(0)})

    candidates = _candidate_text_pairs(
        prepare_texts(left, lower_left), prepare_texts(right, lower_right)
    ).distinct()
    pairs = candidates.join(left, F.col("left_key") == F.xxhash64(lower_left)).join(
        right, F.col("right_key") == F.xxhash64(lower_right)
    )
    scored_pairs = pairs.withColumn(
        "distance", F.levenshtein(lower_left, lower_right, MAX_EDITS)
    )
    return scored_pairs.filter(F.col("distance") >= 0).drop("left_key", "right_key")
