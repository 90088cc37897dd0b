"""Persistent, append-only storage for a search index built in batches.

Postings store raw counts; term weights and the mean document length are computed at query time. Adding documents
therefore rewrites nothing, and any number of batches rank exactly like a single index over all their documents.
"""

from __future__ import annotations

import json
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfpress.llm.lexical_search import LexicalIndex
from shelfpress.workspace import Location

_TABLES = ("lists", "segments")
_COMMIT_MARKER_SUFFIX = ".batch"


def save_index(index: LexicalIndex, folder: str, batch_name: str) -> None:
    """Append an index to the store in ``folder`` under ``batch_name``.

    A batch becomes visible once its commit marker is written, which happens last, so an interrupted call does not
    affect searches. An already committed name is skipped, making reruns idempotent. Committed data is never
    overwritten, and nothing is deleted.
    """
    store = Location(index.lists.sparkSession, str(folder))
    marker = store / f"{quote(batch_name, safe='')}{_COMMIT_MARKER_SUFFIX}"
    if marker.read_note():
        return
    batch_dir = store.new_child("batch")
    for name in _TABLES:
        # Every build numbers its segments from 0, so hash in the batch name to avoid collisions.
        renumbered = getattr(index, name).withColumn(
            "segment", F.xxhash64(F.lit(batch_name), "segment")
        )
        renumbered.write.parquet((batch_dir / name).path)
    marker.write_note(
        json.dumps(
            {
                "folder": batch_dir.name,
                "n_documents": index.n_documents,
                "n_terms": index.n_terms,
            }
        )
    )


def load_index(spark: SparkSession, folder: str) -> LexicalIndex:
    """Load all committed batches in ``folder`` as one index. A document in two batches is counted and found twice."""
    store = Location(spark, str(folder))
    markers = (
        (store / name).read_note()
        for name in store.children()
        if name.endswith(_COMMIT_MARKER_SUFFIX)
    )
    batches = [json.loads(marker) for marker in markers if marker]
    if not batches:
        raise FileNotFoundError(f"There is no search index in {store.path}.")
    tables = (
        spark.read.parquet(
            *((store / batch["folder"] / name).path for batch in batches)
        )
        for name in _TABLES
    )
    return LexicalIndex(
        *tables,
        *(sum(batch[stat] for batch in batches) for stat in ("n_documents", "n_terms")),
    )
