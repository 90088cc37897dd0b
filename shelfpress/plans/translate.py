"""Jobs that build the translation lookup table and report on missing translations and service availability."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfpress.functions.text import MISSING, WORD_PATTERN, word_set
from shelfpress.operators import translations as T
from shelfpress.operators.captures import current_pages
from shelfpress.operators.lexicon import (
    AlignmentConfig,
    draft_translations,
    learn_lexicon,
)
from shelfpress.operators.ordering import number_runs, with_offset_columns
from shelfpress.operators.outcomes import encode_list_fields
from shelfpress.operators.product_pages import parse_product_pages
from shelfpress.operators.similarity import fuzzy_join_texts
from shelfpress.operators.targets import filter_by_shop_kind
from shelfpress.schemas import INPUT_TABLE_SCHEMAS, TRANSLATION_KEY
from shelfpress.settings import MarkupConfig
from shelfpress.sinks.keyed_table import KeyedTable
from shelfpress.sources.tables import Tables
from shelfpress.workspace import materialize, resolve_output_folder, stage, write_table

_LANGUAGE_PAIR_KEY = ["src_lang", "dst_lang"]
# Translations are split into this many folds, one of which is held out for testing.
_TEST_FOLDS = 5


def build_translation_table(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    markup: MarkupConfig = MarkupConfig(),
) -> DataFrame:
    """Write the latest successful translation for each language pair and source text to ``translations``."""
    translations = T.translation_table(
        Tables(spark, data_dir).on_all_cores("translation_pages"), markup
    )
    return write_table(
        translations,
        resolve_output_folder(spark, output, "build_translation_table")
        / "translations",
    )


def translation_backlog(
    spark: SparkSession, data_dir: str, markup: MarkupConfig = MarkupConfig()
) -> DataFrame:
    """Return texts on current pages that have no Russian translation yet, with usage and attempt counts."""
    tables = Tables(spark, data_dir)
    pages = parse_product_pages(
        current_pages(tables["captured_pages"]), T.TRANSLATED_FIELDS, markup
    )
    usage_counts = (
        pages.select("url", F.explode(T.translatable_texts()).alias("source_text"))
        .filter(~F.col("source_text").isin(MISSING, ""))
        .groupBy("source_text")
        .agg(F.count("*").alias("n_uses"), F.count_distinct("url").alias("n_pages"))
    )
    responses = T.parse_translation_responses(
        T.filter_by_language_pair(tables.on_all_cores("translation_pages")), markup
    )
    attempt_counts = responses.groupBy("source_text").agg(
        F.count_distinct("translation_id").alias("n_attempts"),
        F.count("translated_text").alias("n_answers"),
    )
    return (
        usage_counts.join(attempt_counts, "source_text", "left")
        .fillna(0)
        .filter(F.col("n_answers") == 0)
        .drop("n_answers")
    )


def retranslate_stored_products(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    markup: MarkupConfig = MarkupConfig(),
) -> DataFrame:
    """Backfill untranslated English text in the HTML shops' stored products with translations captured since.

    ``products`` is initialized as a copy of the stored table, then only the changed rows are upserted.
    """
    tables = Tables(spark, data_dir)
    folder = resolve_output_folder(spark, output, "retranslate_stored_products")
    stored = tables["stored_products"]
    table = KeyedTable(
        folder / "products", ["row_id"], INPUT_TABLE_SCHEMAS["stored_products"]
    )
    table.write(0, stored)

    translations = T.translation_table(
        T.filter_by_language_pair(tables.on_all_cores("translation_pages")), markup
    )
    retranslated = materialize(
        T.translate_products(
            filter_by_shop_kind(stored, tables["shops"], "html"), translations
        )
    )
    table.write(
        table.next_version(),
        retranslated.filter(F.col("n_changed") > 0).select(*stored.columns),
    )
    return encode_list_fields(retranslated, [*T.TRANSLATED_FIELDS, "n_changed"])


def translation_block_spells(
    spark: SparkSession, data_dir: str, markup: MarkupConfig = MarkupConfig()
) -> DataFrame:
    """Return each period of consecutive blocked requests per language pair, with the time the service recovered."""
    responses = (
        Tables(spark, data_dir)
        .on_all_cores("translation_pages")
        .filter(F.isnotnull("html"))
    )
    blocked_text = F.when(F.col("blocked"), F.col("source_text")).alias("refused_text")
    order_cols = ["fetched_at", "translation_id"]
    requests = (
        T.parse_translation_responses(responses, markup)
        .select(*_LANGUAGE_PAIR_KEY, *order_cols, "blocked", blocked_text)
        .distinct()
    )
    runs = number_runs(
        requests, _LANGUAGE_PAIR_KEY, order_cols, state=["blocked"]
    ).groupBy(*_LANGUAGE_PAIR_KEY, "run", "blocked")
    periods = runs.agg(
        F.min_by("translation_id", F.struct(*order_cols)).alias("first_id"),
        F.min("fetched_at").alias("started_at"),
        F.max("fetched_at").alias("ended_at"),
        F.count("*").alias("n_requests"),
        F.count_distinct("refused_text").alias("n_texts"),
    )
    blocked_periods = with_offset_columns(
        materialize(periods), _LANGUAGE_PAIR_KEY, "run", 1, recovered_at="started_at"
    ).filter("blocked")
    return blocked_periods.select(
        "first_id",
        *_LANGUAGE_PAIR_KEY,
        "started_at",
        "ended_at",
        "n_requests",
        "n_texts",
        "recovered_at",
    )


def frequent_translation_requests(
    spark: SparkSession, data_dir: str, min_share: float = 0.0045
) -> DataFrame:
    """Return texts that account for at least ``min_share`` of all requests, as candidates for a fixed glossary.

    Counts are exact. Log rows must be deduplicated by id anyway, so an approximate sketch would save nothing.
    """
    captures = Tables(spark, data_dir)["translation_pages"]
    total_requests = captures.agg(F.count_distinct("translation_id")).scalar()
    request_counts = captures.groupBy(*TRANSLATION_KEY).agg(
        F.count_distinct("translation_id").alias("n_requests")
    )
    return request_counts.filter(F.col("n_requests") >= total_requests * min_share)


def suggest_near_translations(
    spark: SparkSession,
    data_dir: str,
    min_length: int = 8,
    markup: MarkupConfig = MarkupConfig(),
) -> DataFrame:
    """For each untranslated text, return the translations of all texts within an edit distance of two."""
    captures = T.filter_by_language_pair(
        Tables(spark, data_dir).on_all_cores("translation_pages")
    )
    texts = materialize(
        T.get_requested_texts(captures, markup).select("source_text", "translated_text")
    )
    is_translated = F.col("translated_text").isNotNull()
    untranslated = texts.filter(
        ~is_translated & (F.length("source_text") >= min_length)
    ).select("source_text")
    translated = texts.filter(is_translated).withColumnRenamed(
        "source_text", "known_text"
    )
    matches = fuzzy_join_texts(untranslated, "source_text", translated, "known_text")
    return matches.select("source_text", "known_text", "distance", "translated_text")


def _agreement_report(test_drafts: DataFrame) -> DataFrame:
    """Compute mean Jaccard similarity of draft and reference words, overall and for texts with no unknown words."""
    draft_words = word_set("draft")
    reference_words = word_set("translated_text")
    jaccard = F.size(F.array_intersect(draft_words, reference_words)) / F.size(
        F.array_union(draft_words, reference_words)
    )
    all_words_known = F.col("n_unknown") == 0
    return test_drafts.agg(
        F.count("*").alias("n_texts"),
        F.avg(jaccard).alias("mean_agreement"),
        F.count_if(all_words_known).alias("n_known_texts"),
        F.avg(F.when(all_words_known, jaccard)).alias("mean_known_agreement"),
    )


def draft_missing_translations(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    alignment: AlignmentConfig = AlignmentConfig(),
    markup: MarkupConfig = MarkupConfig(),
) -> DataFrame:
    """Train a lexicon on the captured translations and draft Russian translations for untranslated English texts.

    Returns every requested text with its ``draft`` and ``split``: ``open`` if it has no translation containing a word,
    ``test`` if its translation is held out, otherwise ``train``. Drafts of open texts are written to ``drafts`` for
    review, separately from real translations. ``agreement`` holds the test set metrics, and ``lexicon`` holds the
    model, which ``operators.lexicon.draft_translations`` can apply to new texts.
    """
    folder = resolve_output_folder(spark, output, "draft_missing_translations")
    captures = T.filter_by_language_pair(
        Tables(spark, data_dir).on_all_cores("translation_pages")
    )
    fold = F.when(F.col("translation_id") % _TEST_FOLDS == 0, "test").otherwise("train")
    translated_split = F.when(F.lower("translated_text").rlike(WORD_PATTERN), fold)
    split = F.col("split")
    texts = stage(
        T.get_requested_texts(captures, markup).withColumn(
            "split", translated_split.otherwise("open")
        )
    )
    lexicon = write_table(
        learn_lexicon(texts.filter(split == "train"), alignment), folder / "lexicon"
    )
    drafts = stage(draft_translations(texts, lexicon))
    write_table(_agreement_report(drafts.filter(split == "test")), folder / "agreement")
    write_table(
        drafts.filter(split == "open").select(*TRANSLATION_KEY, "n_unknown", "draft"),
        folder / "drafts",
    )
    return drafts.select("source_text", "split", "n_unknown", "draft")
