"""Removing boilerplate: lines that stand on many different sites.

What counts is on how many sites a line stands, not how often, so a site's own refrain stays. The number of sites
is estimated with one HyperLogLog sketch per line, which tasks merge before the shuffle, so a line in every document
costs one small row per task. Only lines whose estimate is too close to call are counted exactly. All steps are native.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfpress.llm.frames import broadcast_or_salted_join, document_key, join_fields
from shelfpress.llm.text import WHITESPACE, indices, let
from shelfpress.workspace import stage

# An estimate decides by itself if it is this many standard errors away from the threshold.
_STANDARD_ERROR_MARGIN = 6


def explode_lines(docs: DataFrame, site: str = "source") -> DataFrame:
    """Each line that is not blank: its document's ``key``, its ``number``, and hashes of ``line`` and ``site``."""
    texts = docs.select(
        document_key().alias("key"), F.xxhash64(site).alias("site"), "text"
    )
    lines = texts.select(
        "key", "site", F.posexplode(F.split("text", "\n")).alias("number", "line")
    )
    trimmed = lines.withColumn("line", F.btrim("line", F.lit(WHITESPACE))).filter(
        F.col("line") != ""
    )
    return trimmed.withColumn("line", F.unhex(F.md5("line")))


def find_boilerplate_lines(
    lines: DataFrame, min_sites: int, precision: int
) -> DataFrame:
    """Each ``line`` of a ``line_table`` on at least ``min_sites``, with ``n_sites`` and if that is ``exact``."""
    sketches = lines.groupBy("line").agg(
        F.hll_sketch_agg("site", precision).alias("sketch")
    )
    margin = 1 + min_sites * _STANDARD_ERROR_MARGIN * 1.04 / 2 ** (precision / 2)
    estimates = sketches.select(
        "line", F.hll_sketch_estimate("sketch").alias("n_sites")
    )
    candidates = stage(estimates.filter(F.col("n_sites") >= min_sites - margin))
    certain = F.col("n_sites") > min_sites + margin

    doubtful = broadcast_or_salted_join(
        lines,
        candidates.filter(~certain).select("line"),
        "line",
        spread_by=["key", "number"],
    )
    counted = doubtful.groupBy("line").agg(
        F.count_distinct("site").alias("n_sites"), F.lit(True).alias("exact")
    )
    estimated = candidates.filter(certain).withColumn("exact", F.lit(False))
    return counted.filter(F.col("n_sites") >= min_sites).unionByName(estimated)


def _drop_lines(text: Column, numbers: Column) -> Column:
    def rest(lines: Column) -> Column:
        return F.transform(
            F.array_except(indices(F.size(lines)), numbers),
            lambda number: lines[number],
        )

    return F.array_join(let(F.split(text, "\n"), rest), "\n")


def _find_canonical_copies(docs: DataFrame, min_sites: int, site: str) -> DataFrame:
    """The ``key`` of the copy with the smallest ``doc_id`` of each whole text that stands on at least ``min_sites``."""
    rank = F.struct(F.isnull("doc_id"), "doc_id", document_key().alias("key"))
    copies = docs.select(
        F.xxhash64("text").alias("content"),
        F.xxhash64(site).alias("site"),
        rank.alias("first"),
    )
    on_sites = copies.groupBy("content", "site").agg(F.min("first").alias("first"))
    texts = on_sites.groupBy("content").agg(
        F.count("*").alias("n_sites"), F.min("first").alias("first")
    )
    return texts.filter(F.col("n_sites") >= min_sites).select("first.key")


def remove_boilerplate(
    docs: DataFrame,
    min_sites: int = 8,
    site: str = "source",
    precision: int = 10,
    spare_originals: bool = False,
) -> DataFrame:
    """Cut from every ``text`` the lines that stand on at least ``min_sites``; ``removed_lines`` has their numbers.

    Lines end at line feeds, count from 0, and are compared without their outer white space. Blank lines stay.
    ``site`` names the column that tells sites apart, and a sketch has up to ``2 ** precision`` registers.

    A text of nothing but boilerplate becomes empty, and so does a whole document that enough sites have copied. With
    ``spare_originals``, that document's copy with the smallest ``doc_id`` is left as it is.

    Every row comes back, so an empty table gives an empty result. A null text stays null, and a long one is read whole.
    All null sites count as one. Repeated rows add no site and are cut alike, and ``doc_id`` may be null or repeated.
    Other columns pass through, except ``removed_lines``.
    """
    lines = stage(explode_lines(docs, site))
    boilerplate = stage(
        find_boilerplate_lines(lines, min_sites, precision).select("line")
    )
    found = broadcast_or_salted_join(
        lines, boilerplate, "line", spread_by=["key", "number"]
    )
    numbers = found.groupBy("key").agg(
        F.sort_array(F.collect_set("number")).alias("removed_lines")
    )
    if spare_originals:
        numbers = numbers.join(
            _find_canonical_copies(docs, min_sites, site), "key", "left_anti"
        )
    text = F.col("text")
    removed = F.col("removed_lines")
    return join_fields(docs, document_key(), numbers).withColumns(
        {
            "text": F.when(removed.isNull(), text).otherwise(
                _drop_lines(text, removed)
            ),
            "removed_lines": F.coalesce(removed, F.array()),
        }
    )
