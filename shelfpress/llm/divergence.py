"""Term distribution divergence between the sources of a language, and between each source and the whole language.

An outlier source may be spam, machine-generated or mislabelled, and its overrepresented terms indicate why.
Shares (relative frequencies) are integer parts per billion, so all sums are exact. Counts come from ``term_counts``.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfpress.llm.frames import broadcast_or_salted_join
from shelfpress.llm.term_counts import count_terms
from shelfpress.workspace import stage

# A term is a run of ASCII letters and non-ASCII characters.
TERM_PATTERN = r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+"
_FIXED_POINT_SCALE = 10**9
# Sources are compared two tiles at a time, over one block of terms.
_TILE_SOURCES = 256
_BLOCK_TERMS = 512


@dataclass(frozen=True)
class AuditConfig:
    """Settings for the source divergence audit.

    A language's vocabulary is the set of ``pattern`` matches that occur in at least ``min_documents`` of its documents.
    ``smoothing`` is added to every count, and each source's ``top_terms`` most overrepresented terms are reported.
    """

    min_documents: int = 30
    smoothing: int = 5
    top_terms: int = 50
    pattern: str = TERM_PATTERN

    def __post_init__(self):
        if min(self.min_documents, self.smoothing) < 1:
            raise ValueError("min_documents and smoothing must be at least 1.")


def _smoothed_share(count: Column, total_col: str, smoothing: int) -> Column:
    """Return the smoothed share in integer parts per billion, plus one. The intermediate product may exceed 64 bits."""
    denominator = F.greatest(F.col(total_col) + smoothing * F.col("n_terms"), F.lit(1))
    return 1 + F.call_function(
        "div", (count + smoothing).cast("decimal(20)") * _FIXED_POINT_SCALE, denominator
    )


def _source_totals(
    groups: DataFrame, counts: DataFrame, vocabulary: DataFrame
) -> DataFrame:
    """Compute the ``total`` of each ``source``, with its language's ``lang_total``, ``n_terms`` and ``n_sources``."""
    source_counts = counts.select("lang", "source", "count").union(
        groups.select("lang", "source", F.lit(0))
    )
    sources = source_counts.groupBy("lang", "source").agg(F.sum("count").alias("total"))
    lang_rows = vocabulary.select("lang", "lang_count").unionByName(
        groups.select("lang"), allowMissingColumns=True
    )
    languages = lang_rows.groupBy("lang").agg(
        F.sum("lang_count").alias("lang_total"),
        F.count("lang_count").alias("n_terms"),
        F.count_if(F.isnull("lang_count")).alias("n_sources"),
    )
    return sources.join(languages, "lang")


def _compare_tiles(rows: pa.Table) -> pa.Table:
    """Compute partial L1 distances over one block of terms, between the sources of two tiles or within one tile.

    A row with a null ``term`` holds the default share for terms that do not occur in that source.
    """
    sources = rows.filter(rows["term"].is_null()).sort_by("source")
    observed = rows.filter(rows["term"].is_valid())
    ids = sources["source"].to_numpy()
    tiles = sources["tile"].to_numpy()
    terms = observed["term"].combine_chunks().dictionary_encode()
    shares = np.repeat(
        sources["share"].to_numpy()[:, None], len(terms.dictionary), axis=1
    )
    shares[
        np.searchsorted(ids, observed["source"].to_numpy()), terms.indices.to_numpy()
    ] = observed["share"].to_numpy()
    distances = np.array(
        [np.abs(shares - source_shares).sum(axis=1) for source_shares in shares]
    )
    left, right = np.nonzero(
        (sources["partner"].to_numpy()[:, None] == tiles) & (ids[:, None] != ids)
    )
    return pa.table(
        {"source": ids[left], "other": ids[right], "value": distances[left, right]}
    )


def _pairwise_distances(
    shares: DataFrame, totals: DataFrame, smoothing: int
) -> DataFrame:
    """Sum per-block L1 distances into a ``value`` for each ``source`` and ``other`` source of the same language."""
    n_tiles = F.ceil(F.col("n_sources") / _TILE_SOURCES)
    n_blocks = F.floor(F.col("n_terms") / _BLOCK_TERMS) + 1
    common_cols = [
        "lang",
        "source",
        F.pmod("source", n_tiles).alias("tile"),
        n_tiles.alias("n_tiles"),
    ]
    observed = shares.select(
        *common_cols,
        F.pmod(F.xxhash64("term"), n_blocks).alias("block"),
        "term",
        "share",
    )
    all_blocks = F.explode(F.sequence(F.lit(0), n_blocks - 1))
    defaults = totals.select(
        *common_cols,
        all_blocks,
        F.lit(None),
        _smoothed_share(F.lit(0), "total", smoothing),
    )
    paired = observed.union(defaults).withColumn(
        "partner", F.explode(F.sequence(F.lit(0), F.col("n_tiles") - 1))
    )
    tile_pair = {
        "low": F.least("tile", "partner"),
        "high": F.greatest("tile", "partner"),
    }
    grouped = (
        paired.drop("n_tiles")
        .withColumns(tile_pair)
        .groupBy("lang", "block", *tile_pair)
    )
    partial_distances = grouped.applyInArrow(
        _compare_tiles, "source long, other long, value long"
    )
    return partial_distances.groupBy("source", "other").agg(
        F.sum("value").alias("value")
    )


def audit_sources(docs: DataFrame, config: AuditConfig = AuditConfig()) -> DataFrame:
    """Return two rankings per ``lang`` and ``source``, as rows of ``part``, ``item``, ``value`` and ``rank``.

    * ``pair``: every other source of the language, with the L1 distance between the two sources' shares over the
      vocabulary. It is 0 for identical distributions or an empty vocabulary, and nears two billion for disjoint ones.
    * ``term``: the source's terms whose share most exceeds their share in the language, with the excess.

    Ranks start at 1 for the largest value, and ties are broken by the item's byte order. Texts are not truncated. A
    null text, language or source is treated as an empty string, and a source with no terms is still compared.
    Duplicate rows count as separate documents. Other columns, including ``doc_id``, are ignored, and empty input
    gives an empty result.
    """
    lang, source, text = (
        F.coalesce(F.col(name).cast("string"), F.lit(""))
        for name in ("lang", "source", "text")
    )
    hash_keys = [
        F.xxhash64(lang).alias("lang"),
        F.xxhash64(lang, source).alias("source"),
    ]
    groups = stage(
        docs.select(
            *hash_keys, lang.alias("lang_name"), source.alias("name")
        ).distinct()
    )
    counts = stage(
        count_terms(
            docs.select(*hash_keys, text.alias("text")),
            config.pattern,
            config.min_documents,
        )
    )
    vocabulary = counts.groupBy("lang", "term").agg(F.sum("count").alias("lang_count"))
    totals = stage(_source_totals(groups, counts, vocabulary))
    shares = broadcast_or_salted_join(
        counts, totals.drop("lang"), "source", spread_by=["term"]
    )
    shares = shares.withColumn(
        "share", _smoothed_share(F.col("count"), "total", config.smoothing)
    )

    rank = F.row_number().over(
        Window.partitionBy("source").orderBy(F.desc("value"), "item")
    )
    excess = F.col("share") - _smoothed_share(
        F.col("lang_count"), "lang_total", config.smoothing
    )
    scored = shares.join(vocabulary, ["lang", "term"]).withColumns(
        {"item": F.col("term"), "value": excess}
    )
    top_terms = (
        scored.filter(F.col("value") > 0)
        .withColumn("rank", rank)
        .filter(F.col("rank") <= config.top_terms)
    )
    other_names = groups.select(
        F.col("source").alias("other"), F.col("name").alias("item")
    )
    pairs = (
        _pairwise_distances(shares, totals, config.smoothing)
        .join(other_names, "other")
        .withColumn("rank", rank)
    )

    def label_part(part: str, rows: DataFrame) -> DataFrame:
        return rows.select("source", F.lit(part).alias("part"), "item", "value", "rank")

    report = (
        label_part("pair", pairs)
        .union(label_part("term", top_terms))
        .join(groups, "source")
    )
    return report.selectExpr(
        "lang_name AS lang", "name AS source", "part", "item", "value", "rank"
    )
