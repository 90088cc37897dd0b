"""Test the GRU against finite differences and a step-by-step reference, and check its scores on held-out text."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shelfpress.llm import gru
from shelfpress.llm.lm_scoring import (
    TrainingConfig,
    score_documents,
    train_language_model,
)
from shelfpress.llm.queries import language_model_scores
from shelfpress.llm.statements import WORD_COUNT_SCORES_SQL
from tests.helpers import collect_rows
from tests.llm.corpus import (
    Doc,
    documents,
    huge_text,
    lower,
    make_edge_case_docs,
    get_sample_dir,
    run_reference_sql,
    words,
)


@pytest.fixture
def weights():
    rng = np.random.default_rng(0)
    initial_weights = gru.init_weights(np.ones((3, 4)), 4, 0)
    return {
        name: rng.normal(0, 0.5, values.shape)
        for name, values in initial_weights.items()
    }


def reference_log_likelihood(weights, symbols) -> float:
    state = np.zeros(weights["recurrent"].shape[1])
    class_width = weights["member"].shape[1]
    total = 0.0
    for input_symbol, target in zip([gru.END_SYMBOL, *symbols], symbols):
        input_proj = np.split(
            weights["input"] @ weights["embedding"][input_symbol]
            + weights["gate_bias"][:, 0],
            3,
        )
        hidden_proj = np.split(weights["recurrent"] @ state, 3)
        update, reset = (
            1 / (1 + np.exp(-2 * (input_proj[gate] + hidden_proj[gate])))
            for gate in (0, 1)
        )
        state = update * state + (1 - update) * np.tanh(
            input_proj[2] + reset * hidden_proj[2]
        )
        for matrix, target_index in zip(
            (weights["class"], weights["member"][target // class_width]),
            divmod(target, class_width),
        ):
            exp_logits = np.exp(matrix @ np.append(state, 1))
            total += math.log(exp_logits[target_index] / exp_logits.sum())
    return total


def test_gradients_match_finite_differences(weights):
    rng = np.random.default_rng(1)
    window = (
        *rng.integers(0, 12, (2, 6, 3)),
        rng.random((6, 3)) < 0.8,
        rng.normal(size=(4, 3)),
    )
    _, grads, _ = gru.window_gradients(weights, *window)
    for name, values in weights.items():
        step = rng.normal(0, 1e-6, values.shape)
        f_plus, f_minus = (
            gru.window_gradients(weights | {name: values + sign * step}, *window)[0]
            for sign in (1, -1)
        )
        assert (f_plus - f_minus) / 2 == pytest.approx(
            np.vdot(grads[name], step), rel=1e-5
        ), name


@pytest.mark.parametrize("boldness", [1, 300])
def test_float32_gradients_are_close_to_float64(weights, boldness):
    rng = np.random.default_rng(3)
    weights |= {name: weights[name] * boldness for name in ("class", "member")}
    window = (*rng.integers(0, 12, (2, 6, 50)), rng.random((6, 50)) < 0.8)
    state = rng.normal(size=(4, 50))
    _, grads_fp64, _ = gru.window_gradients(weights, *window, state)
    weights_fp32 = {name: values.astype(np.float32) for name, values in weights.items()}
    _, grads_fp32, _ = gru.window_gradients(
        weights_fp32, *window, state.astype(np.float32)
    )
    assert all(
        np.linalg.norm(grads_fp32[name] - grads_fp64[name])
        < 0.001 * np.linalg.norm(grads_fp64[name])
        for name in weights
    )


def test_hidden_state_persists_across_windows_and_resets_between_documents(
    weights, monkeypatch
):
    monkeypatch.setattr(gru, "_WINDOW_TOKENS", 8)
    monkeypatch.setattr(gru, "_MAX_LANES", 3)
    rng = np.random.default_rng(2)
    sequences = [
        [*rng.integers(1, 12, length), gru.END_SYMBOL]
        for length in (0, 90, 3, 17, 17, 1, 40)
    ]
    actual = gru.log_likelihoods(
        weights, np.concatenate(sequences), np.array([len(seq) for seq in sequences])
    )
    assert actual == pytest.approx(
        [reference_log_likelihood(weights, seq) for seq in sequences]
    )


def test_sharded_training_learns_word_order_and_edge_case_counts_are_exact(scattered):
    rng = random.Random(9)
    cycle = "one two three four five six seven".split()
    train_docs = [
        Doc(doc_id, " ".join((cycle * 9)[doc_id % 7 :])) for doc_id in range(300)
    ] + make_edge_case_docs()
    config = TrainingConfig(
        hidden=8, classes=4, class_width=8, shard_tokens=15_000, head_words=40
    )
    model = train_language_model(documents(scattered, train_docs), config)
    texts = [
        " ".join(cycle * 5),
        " ".join(rng.sample(cycle * 5, 35)),
        "never seen",
        huge_text(),
    ]
    docs = [
        Doc(doc_id, text) for doc_id, text in enumerate(texts, 1)
    ] + make_edge_case_docs()
    rows = collect_rows(score_documents(documents(scattered, docs), model))

    counts = Counter(
        token for doc in train_docs for token in [*words(lower(doc.text)), ""]
    )
    expected = []
    for doc in docs:
        token_freqs = [counts[token] for token in [*words(lower(doc.text)), ""]]
        base_score = math.fsum(
            math.log10((count + 1) / (counts.total() + len(counts) + 1))
            for count in token_freqs
        )
        expected.append(
            (
                doc.doc_id,
                len(token_freqs),
                sum(map(bool, token_freqs)),
                counts.total(),
                round(base_score, 5),
            )
        )
    columns = ("doc_id", "n_tokens", "n_known", "train_tokens")
    actual = [(*map(row.get, columns), round(row["base_score"], 5)) for row in rows]
    assert Counter(actual) == Counter(expected)
    assert all(-math.inf < row["score"] < 0 and row["key"] == "mine" for row in rows)
    ordered, shuffled = (
        next(row for row in rows if row["doc_id"] == doc_id) for doc_id in (1, 2)
    )
    assert ordered["score"] > max(ordered["base_score"], shuffled["score"]) + 10

    scores = {row["doc_id"]: row["score"] for row in rows}
    token_to_symbol = dict(
        zip(counts, model.lexicon.look_up(pa.array(counts))[0].tolist())
    )
    for doc in (doc for doc in docs if doc.doc_id in (1, 3, -1, 9000)):
        tokens = [*words(lower(doc.text)), ""]
        symbols = model.lexicon.look_up(pa.array(tokens))[0].tolist()
        expected_score = reference_log_likelihood(model.weights, symbols) / math.log(10)
        for token, symbol in zip(tokens, symbols):
            symbol_total = sum(
                counts[other] + 1
                for other in counts
                if token_to_symbol[other] == symbol
            )
            expected_score += math.log10(
                (counts[token] + 1) / (symbol_total + (symbol >= model.lexicon.n_own))
            )
        assert scores[doc.doc_id] == pytest.approx(expected_score, rel=1e-4)


def test_empty_input_returns_untrained_model_and_no_scores(spark):
    model = train_language_model(documents(spark, []))
    assert score_documents(documents(spark, []), model).isEmpty()
    row = score_documents(documents(spark, [Doc(1, "any text")]), model).first()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score) == (
        3,
        0,
        0,
        0,
    ) and row.score < 0


def test_model_outperforms_unigram_baseline_on_held_out_sample_documents(spark):
    scores = language_model_scores(spark, get_sample_dir()).toArrow()
    docs = pq.read_table(f"{get_sample_dir()}/documents.parquet")
    rows = {row["doc_id"]: row for row in scores.to_pylist()}
    assert len(rows) == len(scores) == len(docs)
    folds = pa.table(
        {
            "doc_id": list(rows),
            "held_out": [zlib.crc32(b"%d" % doc_id) % 7 == 2 for doc_id in rows],
        }
    )
    for expected in run_reference_sql(
        WORD_COUNT_SCORES_SQL, documents=docs, folds=folds
    ):
        assert {
            name: rows[expected["doc_id"]][name] for name in expected
        } == pytest.approx(expected)
    assert (
        np.mean(
            [
                row["score"] > row["base_score"]
                for row in rows.values()
                if row["held_out"]
            ]
        )
        > 0.9
    )
