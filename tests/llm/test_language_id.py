"""Test language identification against a reference PPM coder and on held-out documents."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shelfpress.llm import language_id
from shelfpress.llm.language_id import (
    identify_languages,
    stratified_sample,
    train_language_id_model,
)
from shelfpress.llm.queries import predicted_languages
from tests.helpers import collect_rows
from tests.llm.corpus import (
    Doc,
    documents,
    huge_text,
    make_edge_case_docs,
    generate_text,
    get_sample_dir,
)

RNG = random.Random(2)
LABELLED_DOCS = [
    Doc(doc_id, generate_text(RNG, 40, lang), lang)
    for doc_id, lang in enumerate(["aa", "bb"] * 10)
] + make_edge_case_docs()


@pytest.fixture(scope="module")
def model(spark):
    return train_language_id_model(documents(spark, LABELLED_DOCS))


def reference_code_lengths(
    train_texts: list[bytes], texts: list[bytes], order: int
) -> list[float]:
    context_counts = defaultdict(Counter)
    code_lengths = []
    for text in train_texts:
        for pos, byte in enumerate(text):
            for context_length in range(min(order, pos) + 1):
                context_counts[text[pos - context_length : pos]][byte] += 1
    for text in texts:
        bits = 0.0
        for pos, byte in enumerate(text):
            excluded = set()
            for counts in filter(
                None,
                (
                    context_counts[text[pos - n : pos]]
                    for n in range(min(order, pos), -1, -1)
                ),
            ):
                total = sum(
                    count for symbol, count in counts.items() if symbol not in excluded
                ) + len(counts)
                bits -= math.log2(counts.get(byte, len(counts)) / total)
                if byte in counts:
                    break
                excluded |= counts.keys()
            else:
                bits += math.log2(256 - len(excluded))
        code_lengths.append(bits)
    return code_lengths


def test_code_lengths_match_reference_across_slab_boundaries(model, monkeypatch):
    monkeypatch.setattr(language_id, "_SLAB_BYTES", 7)
    texts = [
        "",
        "k",
        "ka",
        "",
        "vël kato",
        "😀 unseen",
        generate_text(RNG, 30),
        generate_text(RNG, 30, "bb"),
        "",
    ]
    actual = model.code_lengths(pa.array(texts))
    for column, lang in enumerate(model.trees):
        train_texts = [
            doc.text.encode() for doc in LABELLED_DOCS if doc.lang == lang and doc.text
        ]
        assert actual[:, column] == pytest.approx(
            reference_code_lengths(train_texts, [text.encode() for text in texts], 3)
        )


def test_scores_match_normalized_reference_probabilities(spark, model):
    docs = [
        Doc(doc_id, text)
        for doc_id, text in enumerate(["m", "ri", "u o", "ka vël", "lm ra"])
    ]
    train_sets = [
        [doc.text.encode() for doc in LABELLED_DOCS if doc.lang == lang and doc.text]
        for lang in model.trees
    ]
    likelihoods = np.exp2(
        -np.array(
            [
                reference_code_lengths(texts, [doc.text.encode() for doc in docs], 3)
                for texts in train_sets
            ]
        )
    )
    rows = identify_languages(documents(spark, docs), model).orderBy("doc_id").collect()
    assert [row.score for row in rows] == pytest.approx(
        likelihoods.max(axis=0) / likelihoods.sum(axis=0)
    )


def test_stratified_sample_is_bounded_and_retains_rare_languages(spark):
    docs = [
        Doc(doc_id, f"{doc_id:0100}", "aa" if doc_id > 4 else "bb")
        for doc_id in range(3000)
    ]
    sample = stratified_sample(documents(spark, docs), sample_bytes=20_000).collect()
    lang_counts = Counter(row.lang for row in sample)
    assert (
        100 <= lang_counts["aa"] <= 125
        and lang_counts["bb"] == 5
        and all(len(row.text) == 100 for row in sample)
    )


def test_probabilities_sum_to_one_for_each_context(model):
    for tree in model.trees.values():
        for context in (b"\1", b"\1k", b"\1ka", b"\1ch", b"\1??"):
            bits = tree.code_lengths((int.from_bytes(context) << 8) + np.arange(256))
            assert np.exp2(-bits).sum() == pytest.approx(1)


def test_predictions_use_full_text_and_handle_edge_case_rows(spark, model):
    mixed_doc = Doc(1, f"{generate_text(RNG, 2000)} {generate_text(RNG, 6000, 'bb')}")
    docs = [
        mixed_doc,
        Doc(2, "完全に別の文字"),
        Doc(9003, huge_text()),
        *make_edge_case_docs(),
    ]
    rows = collect_rows(identify_languages(documents(spark, docs), model))
    predictions = {row["text"]: (row["lang_pred"], row["accepted"]) for row in rows}
    assert len(rows) == len(docs) and all(
        row["key"] == "mine" and 0 <= row["score"] <= 1 for row in rows
    )
    assert (
        predictions[mixed_doc.text] == ("bb", True)
        and not predictions["完全に別の文字"][1]
    )
    assert all(predictions[text] == ("und", False) for text in (None, "", "12 34"))
    assert all(
        row["accepted"] and row["lang_pred"] == "aa"
        for row in rows
        if row["doc_id"] in (9003, 9005, -1)
    )


def test_model_trained_on_empty_input_predicts_undetermined(spark):
    untrained_model = train_language_id_model(documents(spark, []))
    assert identify_languages(documents(spark, []), untrained_model).isEmpty()
    row = identify_languages(
        documents(spark, [Doc(1, "kato")]), untrained_model
    ).first()
    assert (row.lang_pred, row.score, row.accepted) == ("und", 0, True)


def test_accuracy_on_held_out_sample_documents(spark):
    true_langs = {
        row["doc_id"]: row["lang"]
        for row in pq.read_table(f"{get_sample_dir()}/documents.parquet").to_pylist()
    }
    rows = collect_rows(predicted_languages(spark, get_sample_dir()))
    assert sorted(row["doc_id"] for row in rows) == sorted(true_langs)
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 3 == 1)
        for row in rows
    )
    assert (
        np.mean(
            [
                row["lang_pred"] == true_langs[row["doc_id"]]
                for row in rows
                if row["held_out"]
            ]
        )
        >= 0.99
    )
