"""Corpus jobs. Each applies one operator with production settings to a full table in a data directory."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfpress.llm.best_fit import split_documents, pack_best_fit
from shelfpress.llm.divergence import audit_sources
from shelfpress.llm.language_id import identify_languages, train_language_id_model
from shelfpress.llm.lexical_search import build_index, rank_documents
from shelfpress.llm.licenses import scan_licenses
from shelfpress.llm.line_dedup import remove_boilerplate
from shelfpress.llm.lm_scoring import score_documents, train_language_model
from shelfpress.llm.mixing import mix_sources, assign_cyclic_weights
from shelfpress.llm.neighbours import build_graph, search
from shelfpress.llm.packing import pack_documents
from shelfpress.llm.quality import evaluate_quality
from shelfpress.llm.simhash import find_near_duplicate_groups
from shelfpress.workspace import Location

SOURCE_WEIGHTS = (5, 2, 1)
TOKENIZER_NAME = "word_bpe_49k.json"
END_ID = 2
BEST_FIT_END_ID = 1
N_NEIGHBOURS = 20
_SPLIT_BYTES = 4 << 20


def read_parquet(table: Location) -> DataFrame:
    """Read a Parquet table, repartitioning only if it is too small to use all cores."""
    df = table.spark.read.parquet(table.path)
    parallelism = table.spark.sparkContext.defaultParallelism
    return (
        df
        if table.n_bytes() >= parallelism * _SPLIT_BYTES
        else df.repartition(parallelism)
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_parquet(Location(spark, f"{data_dir}/{name}.parquet"))


def get_tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the path of the production tokenizer in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_NAME)


def _in_fold(n_folds: int, fold: int) -> Column:
    """Check whether ``doc_id`` hashes to ``fold``. Rows with a null id are in no fold, so they are never held out."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
    ).eqNullSafe(fold)


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of each document, holding out a third from training to measure accuracy."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _in_fold(3, 1)
    )
    predictions = identify_languages(
        docs, train_language_id_model(docs.filter(~F.col("held_out")))
    )
    return predictions.select(
        "doc_id", "held_out", "lang_pred", "score", "bits_per_byte", "accepted"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a corpus-sized mix, with up to three epochs per source."""
    docs = read_table(spark, data_dir, "documents")
    mixed = mix_sources(
        docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), cut_last=True
    )
    first_position = F.get("positions", 0).alias("first_position")
    return mixed.select(
        "doc_id", "size", "source_size", "target", "taken", "source", first_position
    )


def boilerplate_free_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that appear in eight or more sources from each document's text."""
    cleaned = remove_boilerplate(read_table(spark, data_dir, "documents"))
    return cleaned.select(
        "doc_id", "text", F.size("removed_lines").cast("long").alias("n_removed")
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find 20 approximate nearest neighbours by inner product for every 20th embedding id, using graph search."""
    vectors = read_table(spark, data_dir, "embeddings")
    return search(
        build_graph(vectors, N_NEIGHBOURS),
        vectors.filter(F.col("vec_id") % 20 == 0),
        N_NEIGHBOURS,
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a recurrent model, holding out a seventh from training."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", _in_fold(7, 2).alias("held_out"), "text"
    )
    return score_documents(docs, train_language_model(docs.filter(~F.col("held_out"))))


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 4,096-token sequences and return each piece's position and token id checksum."""
    pieces = pack_documents(
        read_table(spark, data_dir, "documents"),
        get_tokenizer_path(tokenizer_dir),
        END_ID,
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "loss_tokens",
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest ``doc_id`` in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.select(
        "doc_id",
        F.format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licences that each document names or quotes."""
    findings = scan_licenses(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return findings.withColumn("n_matches", F.size("matches").cast("long")).drop(
        "matches"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's statistics, apply the fixed rules and check for outliers by language and source."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", "source"
    )
    return evaluate_quality(docs).drop("lang", "source")


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten documents by BM25 for each benchmark item, as candidates for test data contamination."""
    index = build_index(read_table(spark, data_dir, "documents"))
    return rank_documents(index, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare term distributions between sources of the same language and list their overrepresented terms."""
    return audit_sources(read_table(spark, data_dir, "documents"))


def best_fit_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Best-fit pack documents into 4,096-token sequences, splitting only longer ones. Checksums replace token ids."""
    pieces = split_documents(
        read_table(spark, data_dir, "documents"),
        get_tokenizer_path(tokenizer_dir),
        BEST_FIT_END_ID,
    )
    return pack_best_fit(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))
