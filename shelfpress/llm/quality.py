"""Quality rules: two fixed ones, and rejecting documents that are outliers among their peers. All steps are native.

A document's peers have its language and source. Its statistics are held against their robust mean and covariance,
which junk cannot pull its way, so a code forum may be full of symbols while a news site may not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfpress.llm.frames import (
    MaterializedTextStats,
    broadcast_or_salted_join,
    digest,
)
from shelfpress.llm.robust_covariance import (
    chi_square_quantile,
    fit_robust_covariance,
    squared_mahalanobis,
)
from shelfpress.llm.text import WORD_PATTERN, indices, let, extract_words
from shelfpress.operators.lookup import salted_join
from shelfpress.workspace import stage

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
SYMBOL_PATTERN = r"[#*$%&|<>]"
BASE_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _count_repeated_words(words: Column) -> Column:
    """How many words lie in a three-word window that occurs again. Sorted by hash, equal windows are neighbours."""

    def covered(windows: Column) -> Column:
        def repeated(window: Column, place: Column) -> Column:
            return window["hash"].isin(
                F.get(windows, place - 1)["hash"], F.get(windows, place + 1)["hash"]
            )

        spans = F.transform(
            F.filter(windows, repeated),
            lambda window: F.sequence(window["at"], window["at"] + 2),
        )
        return F.size(F.array_distinct(F.flatten(spans)))

    def window_at(at: Column) -> Column:
        return F.struct(
            F.xxhash64(words[at], words[at + 1], words[at + 2]).alias("hash"),
            at.alias("at"),
        )

    return let(
        F.sort_array(F.transform(indices(F.size(words) - 2), window_at)), covered
    )


def text_statistics(text: Column) -> Column:
    """A struct of counts over a whole text. Lines count only if they have a word."""
    text = F.coalesce(text, F.lit(""))

    def counts(words: Column, lines: Column) -> Column:
        values = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": F.size(lines),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
            "n_non_letters": F.regexp_count(text, F.lit(r"[^\p{L}\p{M}\s]")),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in values.items())
        )

    with_words = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return let(
        extract_words(text),
        lambda words: let(with_words, lambda lines: counts(words, lines)),
    )


def _build_features() -> list[Column]:
    """Roughly normal transforms of the counts, each in units of a difference too small to matter. Length is no flaw."""

    def root_share(part: str, whole: str) -> Column:
        return F.sqrt(F.try_divide(part, whole))

    return [
        F.log(F.try_divide("word_chars", "n_words")) / 0.06,
        root_share("n_symbols", "word_chars") / 0.03,
        root_share("n_capitals", "word_chars") / 0.05,
        root_share("n_non_letters", "word_chars") / 0.05,
        root_share("n_dup_lines", "n_lines") / 0.12,
        root_share("n_repeat_words", "n_words") / 0.12,
    ]


def _select_peer_groups(members: DataFrame, min_peers: int) -> DataFrame:
    """Each ``group`` that is, for some document, the first of its ``groups`` with ``min_peers``, or else the last."""
    options = members.groupBy("groups", "choice", "group").count()
    sizes = members.groupBy("group").agg(F.count("*").alias("n_peers"))
    will_do = (F.col("n_peers") >= min_peers) | (
        F.col("choice") == F.size("groups") - 1
    )
    sized = salted_join(options, sizes, ["group"], spread_by=["groups"]).filter(will_do)
    return (
        sized.groupBy("groups")
        .agg(F.min_by("group", "choice").alias("group"))
        .select("group")
        .distinct()
    )


def _peer_group_distances(
    points: DataFrame, size: int, min_peers: int, support: float
) -> DataFrame:
    """The squared ``distance`` of each ``key`` from the group that judges it."""
    members = points.select("*", F.posexplode("groups").alias("choice", "group"))
    members = stage(
        broadcast_or_salted_join(
            members.drop("groups"),
            stage(_select_peer_groups(members, min_peers)),
            "group",
            ["key"],
        )
    )
    judged = broadcast_or_salted_join(
        members, fit_robust_covariance(members, size, support), "group", ["key"]
    )
    return judged.groupBy("key").agg(
        F.min_by(squared_mahalanobis(size), "choice").alias("distance")
    )


def evaluate_quality(
    docs: DataFrame,
    confidence: float = 0.999999,
    support: float = 0.7,
    min_peers: int = 50,
) -> DataFrame:
    """Every row without its ``text``, with that whole text's counts and whether it is ``kept``.

    ``base_failed`` marks fewer than 50 words, or over half of them in repeated three-word windows. Any other
    document has a Mahalanobis ``distance`` from its peers, and is kept if a normal population would have the share
    ``confidence`` of its members no further out. ``support`` is that of ``fit_groups``.

    With under ``min_peers`` in its language and source, a document is held against its whole language, and if that
    has too few as well, against the whole corpus. Null is a language or source like any other. A null or empty text
    has no words and fails. Repeated rows all count, and peers that tie in their counts get the same verdict. An empty
    table gives an empty result. Other columns pass through, unless they have the name of a result.
    """
    groups = F.array(digest("lang", "source"), digest("lang"), F.lit(b"corpus"))
    measured = MaterializedTextStats(
        docs,
        let(
            text_statistics(F.col("text")),
            lambda counts: counts.withField("groups", groups),
        ),
    )
    n_words = F.col("n_words")
    features = _build_features()
    failed = (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * n_words
    )
    points = measured.rows.filter(~failed).select(
        "key", "groups", F.array(*features).alias("x")
    )
    distances = _peer_group_distances(points, len(features), min_peers, support)
    inside = F.col("distance") <= chi_square_quantile(confidence, len(features))
    findings = measured.rows.join(distances, "key", "left").select(
        "key",
        failed.alias("base_failed"),
        (~failed & inside).alias("kept"),
        F.sqrt("distance").alias("distance"),
    )
    return measured.report(BASE_COLUMNS, findings)
