"""A word-for-word translator, learnt from translated texts by word alignment. All steps are native.

Shop texts are short phrases over a small vocabulary and keep their order in translation. So each translated word is
taken to stem from a source word near the same relative place (IBM Model 2 with the diagonal prior of Dyer et al.,
2013), and expectation maximization finds which. A source word then means what it was most often turned into: one word,
several, or none. The model is a table that is applied by a join, so the vocabulary may be of any size.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfpress.functions.text import WORD_PATTERN
from shelfpress.operators.lookup import salted_join
from shelfpress.workspace import stage


@dataclass(frozen=True)
class AlignmentConfig:
    """A word may move up to ``reach`` places, and each place makes that ``exp(tension)`` times less likely.

    The probabilities are estimated ``passes`` times.
    """

    reach: int = 3
    tension: float = 1.5
    passes: int = 2


def _words(text: Column | str) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def _candidate_alignments(pairs: DataFrame, alignment: AlignmentConfig) -> DataFrame:
    """The ``prior`` of linking each ``target`` word at its ``slot`` to each source ``word`` at a nearby ``place``."""

    def near(target: Column, slot: Column) -> Column:
        centre = (slot + 0.5) * F.size("words") / F.size("targets") - 0.5
        first = F.greatest(F.ceil(centre - alignment.reach), F.lit(0)).cast("int")

        def link(word: Column, step: Column) -> Column:
            prior = F.exp(-alignment.tension * F.abs(first + step - centre))
            return F.struct(slot, target, first + step, word, prior)

        return F.transform(F.slice("words", first + 1, 2 * alignment.reach + 1), link)

    links = F.inline(F.flatten(F.transform("targets", near)))
    return pairs.select("pair", links.alias("slot", "target", "place", "word", "prior"))


def _align_words(pairs: DataFrame, alignment: AlignmentConfig) -> DataFrame:
    """Each ``target`` word with the ``place`` of the source ``word`` that it most likely stems from."""
    links = _candidate_alignments(pairs, alignment).withColumn("odds", F.col("prior"))
    for _ in range(alignment.passes):
        share = F.try_divide(
            "odds", F.sum("odds").over(Window.partitionBy("pair", "slot"))
        )
        links = stage(links.withColumn("odds", share))
        counts = links.groupBy("word", "target").agg(F.sum("odds").alias("count"))
        totals = links.groupBy("word").agg(F.sum("odds").alias("total"))
        chances = stage(salted_join(counts, totals, ["word"], spread_by=["target"]))
        weighed = salted_join(
            links, chances, ["word", "target"], spread_by=["pair", "slot"]
        )
        links = weighed.withColumn(
            "odds", F.col("prior") * F.col("count") / F.col("total")
        ).drop("count", "total")
    # Rounding keeps the order in which shares were added from deciding a tie.
    best = F.max(F.struct(F.round("odds", 9), "place", "word")).alias("best")
    return (
        links.groupBy("pair", "slot", "target")
        .agg(best)
        .select("pair", "best.place", "best.word", "slot", "target")
    )


def learn_lexicon(
    translations: DataFrame, alignment: AlignmentConfig = AlignmentConfig()
) -> DataFrame:
    """Every lower-cased ``word`` of a ``source_text``, with its ``translation`` and the ``n_uses`` that show it.

    Each row's ``translated_text`` must have a word. Texts may be of any length, and repeated rows count once.
    """
    sides = (
        _words(F.lower("source_text")).alias("words"),
        _words(F.lower("translated_text")).alias("targets"),
    )
    pairs = stage(
        translations.select(*sides)
        .distinct()
        .withColumn("pair", F.monotonically_increasing_id())
    )
    uses = pairs.select("pair", F.posexplode("words").alias("place", "word"))
    offspring = uses.unionByName(
        _align_words(pairs, alignment), allowMissingColumns=True
    ).groupBy("pair", "place", "word")
    phrase = F.array_join(
        F.sort_array(F.collect_list(F.struct("slot", "target")))["target"], " "
    )
    votes = (
        offspring.agg(phrase.alias("translation"))
        .groupBy("word", "translation")
        .agg(F.count("*").alias("n_uses"))
    )
    best = F.max(F.struct("n_uses", "translation")).alias("best")
    return (
        votes.groupBy("word")
        .agg(best)
        .select("word", "best.translation", "best.n_uses")
    )


def _learn_transliteration(lexicon: DataFrame) -> tuple[str, str]:
    """Letters, and the letter that each most often becomes in words that keep their length, as names do.

    There is at most one row per letter of Unicode, so the table can be a literal.
    """
    kept = lexicon.filter(F.length("word") == F.length("translation"))
    letters = kept.select(
        F.inline(F.arrays_zip(F.split("word", ""), F.split("translation", ""))).alias(
            "old", "new"
        )
    )
    votes = (
        letters.filter(F.concat("old", "new").rlike(r"^\p{L}{2}$"))
        .groupBy("old", "new")
        .count()
    )
    chosen = dict(
        votes.groupBy("old").agg(F.max(F.struct("count", "new"))["new"]).collect()
    )
    return "".join(chosen), "".join(chosen.values())


def _match_case(model: Column, text: Column) -> Column:
    def is_capitals(part: Column) -> Column:
        return (part == F.upper(part)) & (part != F.lower(part))

    capitalized = F.concat(F.upper(F.left(text, F.lit(1))), F.substr(text, F.lit(2)))
    shouted = F.when(is_capitals(model) & (F.length(model) > 1), F.upper(text))
    return shouted.when(is_capitals(F.left(model, F.lit(1))), capitalized).otherwise(
        text
    )


def draft_translations(texts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Add to each ``source_text`` its ``draft``, and in ``n_unknown`` how many distinct words the lexicon lacks.

    Those are mostly names, and are spelt out in the letters of the other language. Capitals and all that stands
    between words are kept, so a text without words is its own draft. ``texts`` is read twice.
    """
    key = F.unhex(F.sha2("source_text", 256))
    text = F.col("source_text")
    keyed = texts.withColumn("_key", key)
    lowered = F.lower(text)
    gaps = F.split(lowered, WORD_PATTERN).alias("gap")
    steps = F.arrays_zip(
        gaps, _words(lowered).alias("word"), _words(text).alias("model")
    )
    words = (
        keyed.select("_key", text)
        .distinct()
        .select("_key", F.posexplode(steps))
        .select("_key", "pos", "col.*")
    )
    found = salted_join(
        words,
        lexicon.select("word", "translation"),
        ["word"],
        spread_by=["_key", "pos"],
    )
    drafted = found.withColumn(
        "drafted",
        F.coalesce(
            "translation", F.translate("word", *_learn_transliteration(lexicon))
        ),
    )
    piece = F.struct(
        "pos",
        F.concat_ws("", "gap", _match_case(F.col("model"), F.col("drafted"))).alias(
            "text"
        ),
    )
    drafts = drafted.groupBy("_key").agg(
        F.size(F.collect_set(F.when(F.isnull("translation"), F.col("word")))).alias(
            "n_unknown"
        ),
        F.array_join(F.sort_array(F.collect_list(piece))["text"], "").alias("draft"),
    )
    return keyed.join(drafts, "_key", "left").drop("_key")
