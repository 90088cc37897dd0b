"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last
preserve their input columns, including extra columns of any name. Every stage reads untruncated texts, returns an
empty DataFrame for empty input, and treats a null ``doc_id`` or ``source`` as a regular value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfpress.llm.frames import keeping_columns
from shelfpress.llm.language_id import (
    UNDETERMINED,
    identify_languages,
    train_language_id_model,
)
from shelfpress.llm.line_dedup import remove_boilerplate
from shelfpress.llm.mixing import mix_sources, assign_cyclic_weights, explode_mix
from shelfpress.llm.packing import pack_documents
from shelfpress.llm.queries import (
    END_ID,
    SOURCE_WEIGHTS,
    read_parquet,
    get_tokenizer_path,
)
from shelfpress.llm.simhash import keep_leaders, find_near_duplicate_groups
from shelfpress.llm.text import WORD_PATTERN
from shelfpress.workspace import Location, scratch_folder


@keeping_columns
def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that clearly match none of the labelled languages, and fill in missing labels.

    Texts that are null, empty, contain no letters or tie between two languages are dropped. Duplicate rows are kept
    or dropped together. If no row has a label, every text that contains a letter is kept.
    """
    accepted_df = identify_languages(docs, train_language_id_model(docs)).filter(
        "accepted"
    )
    return accepted_df.withColumn(
        "lang", F.coalesce("lang", F.nullif(F.col("lang_pred"), F.lit(UNDETERMINED)))
    )


@keeping_columns
def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many sources, and drop documents that have no words left as a result.

    If many sources share an entire text, its first copy is kept. Null texts, empty texts and duplicate rows are also
    kept. ``n_chars`` is recomputed for modified texts.
    """
    is_modified = F.size("removed_lines") > 0
    cleaned_df = remove_boilerplate(docs, spare_originals=True).filter(
        ~is_modified | F.col("text").rlike(WORD_PATTERN)
    )
    return cleaned_df.withColumn(
        "n_chars", F.when(is_modified, F.length("text")).otherwise(F.col("n_chars"))
    )


@keeping_columns
def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group.

    Duplicate rows are reduced to one, and ties on id are broken by text hash. Texts without words form one group.
    """
    return keep_leaders(docs, find_near_duplicate_groups(docs))


@keeping_columns
def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the source weights, emitting each zero to three times with its original id.

    Texts without words are never sampled. Duplicate rows are sampled equally often, and a seeded hash breaks ties.
    """
    return explode_mix(mix_sources(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the chunks of all documents, each with its token ids and its position in a 4,096-token sequence.

    Chunks are assigned to sequences by hash, so any range of sequences has the mix's proportions on average. A null
    or empty text yields only the end token id, long texts are split, and duplicate rows are packed separately.
    """
    chunks_df = pack_documents(docs, get_tokenizer_path(), END_ID)
    return chunks_df.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("language_id", filter_languages),
    ("line_dedup", strip_boilerplate),
    ("simhash_near_dedup", drop_near_duplicates),
    ("source_mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table, checkpointing each intermediate result as Parquet.

    Checkpoints go to shared scratch space, or to one folder per stage in ``output``. If ``output`` already contains
    completed stages, the run resumes after them, or raises ValueError if they came from a different or modified table.
    """
    input_table = Location(spark, f"{sf_dir}/documents.parquet")
    docs = read_parquet(input_table)
    fingerprint = f"{input_table.uri} of {input_table.n_bytes()} bytes"
    checkpoint_dir = (
        scratch_folder(spark, "corpus")
        if output is None
        else Location(spark, str(output))
    )
    if not (stored_fingerprint := (checkpoint_dir / "input").read_note()):
        (checkpoint_dir / "input").write_note(fingerprint)
    elif stored_fingerprint != fingerprint:
        raise ValueError(
            f"{checkpoint_dir.path} holds the stages for {stored_fingerprint}. Choose another output folder."
        )
    for name, stage in STAGES[:-1]:
        success_marker = checkpoint_dir / f"{name}.finished"
        if not success_marker.read_note():
            attempt_dir = checkpoint_dir.new_child(name)
            stage(spark, docs, sf_dir).write.parquet(attempt_dir.path)
            success_marker.write_note(attempt_dir.name)
        docs = read_parquet(checkpoint_dir / success_marker.read_note())
    return STAGES[-1][1](spark, docs, sf_dir)
