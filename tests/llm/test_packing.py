"""Test that packing tokenized documents into sequences round-trips losslessly."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter
from itertools import accumulate, product
from operator import le, sub
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shelfpress.llm.packing import (
    SequenceLimits,
    assemble_sequences,
    dot_product_bins,
    pack_documents,
)
from shelfpress.llm.queries import packed_pieces, get_tokenizer_path
from shelfpress.llm.tokenizing import Encoder
from shelfpress.workspace import stage
from tests.brute_force import grouped
from tests.helpers import collect_rows
from tests.llm.corpus import (
    Doc,
    documents,
    make_edge_case_docs,
    generate_text,
    get_sample_dir,
)


def reference_token_ids(
    texts: list[str | None], path: str, specials_as_text: bool = False
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(path)
    if specials_as_text:
        tokenizer.encode_special_tokens = True
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def assert_contiguous(pieces: list[dict], limits: SequenceLimits) -> None:
    for sequence_pieces in grouped(pieces, "sequence_id", order=["offset"]).values():
        *offsets, total = accumulate(
            (piece["length"] for piece in sequence_pieces), initial=0
        )
        assert [
            piece["offset"] for piece in sequence_pieces
        ] == offsets and total <= limits.tokens
        assert (
            len(sequence_pieces) <= limits.segments
            and sum(piece["loss_tokens"] for piece in sequence_pieces)
            <= limits.loss_tokens
        )


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
@pytest.mark.parametrize("specials_as_text", [False, True])
def test_word_cache_preserves_token_ids(name, specials_as_text):
    rng = random.Random(7)
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    parts = [
        *" \t\n\r\x0b\x1f\x85  '.,1İΣßÀéÿ×J̌́😀\x00",
        "it's",
        "Word",
        "kato",
        " ",
        "<|endoftext|>",
    ]
    parts += ["<|startoftext|>", "<|StartOfText|>", "<|ENDOFTEXT|>"]
    encoder = Encoder(Path(path).read_text(encoding="utf-8"), 3000, specials_as_text)
    for _ in range(4):
        texts = [
            None,
            *("".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(600)),
        ]
        assert [
            ids.tolist() for ids in encoder.encode(pa.array(texts))
        ] == reference_token_ids(texts, path, specials_as_text)


def test_early_word_splitting_and_case_folding_preserve_token_ids():
    chars = [*"aHJtWsßÿÉΣ1'.,@[`{ \n", "\u0301", "\u0308", "\u030a", "\u030c", "\u0331"]
    texts = [
        *map("".join, product(chars, repeat=3)),
        "",
        None,
        "we'll. I'D, a.b,C",
        "ß" * 3000,
    ]
    encoder = Encoder(Path(get_tokenizer_path()).read_text(encoding="utf-8"))
    assert [
        ids.tolist() for ids in encoder.encode(pa.array(texts))
    ] == reference_token_ids(texts, get_tokenizer_path())
    assert [len(ids) for ids in encoder.encode(pa.array([None, ""]))] == [0, 0]


def test_bin_packing_pairs_pieces_with_complementary_demands():
    demands = np.array([[5, 1, 5], [4, 1, 1], [5, 1, 0], [6, 1, 5]])
    assert [
        bin_items.tolist()
        for bin_items in dot_product_bins(demands, np.array([10, 2, 6]))
    ] == [[3, 1], [0, 2]]


def test_bin_packing_selects_fitting_piece_with_largest_dot_product():
    rng, capacity = random.Random(9), (64, 4, 32)
    for _ in range(100):
        demands = [
            (length := rng.randint(1, 64), 1, rng.randint(0, min(length, 32)))
            for _ in range(40)
        ]
        pending, expected = list(range(40)), []
        while pending:
            free_capacity, bin_items = capacity, []
            while candidates := [
                i for i in pending if all(map(le, demands[i], free_capacity))
            ]:
                scores = [
                    sum(
                        a * b / c**2
                        for a, b, c in zip(demands[i], free_capacity, capacity)
                    )
                    for i in candidates
                ]
                bin_items.append(best := candidates[scores.index(max(scores))])
                pending.remove(best)
                free_capacity = tuple(map(sub, free_capacity, demands[best]))
            expected.append(bin_items)
        assert [
            bin_items.tolist()
            for bin_items in dot_product_bins(np.array(demands), np.array(capacity))
        ] == expected


def test_instruction_packing_respects_all_limits_and_preserves_token_ids(scattered):
    rng = random.Random(8)
    limits = SequenceLimits(tokens=96, segments=4, loss_tokens=60)
    docs = [
        *(
            Doc(i, generate_text(rng, rng.randrange(30)), source=generate_text(rng, i))
            for i in range(80)
        )
    ]
    docs += [*make_edge_case_docs(), *[docs[5]] * 40]
    pieces_df = stage(
        pack_documents(
            documents(scattered, docs),
            get_tokenizer_path(),
            2,
            limits,
            "source",
            pool_size=100,
        )
    )
    rows = collect_rows(pieces_df)
    assert_contiguous(rows, limits)

    encoded_prompts, encoded_texts = (
        reference_token_ids([getattr(doc, name) for doc in docs], get_tokenizer_path())
        for name in ("source", "text")
    )
    expected = Counter(
        (doc.doc_id, position, token_id, position >= len(prompt_ids))
        for doc, prompt_ids, text_ids in zip(docs, encoded_prompts, encoded_texts)
        for position, token_id in enumerate([*prompt_ids, *text_ids, 2])
    )
    assert expected == Counter(
        (
            row["doc_id"],
            row["start"] + position,
            token_id,
            position >= row["length"] - row["loss_tokens"],
        )
        for row in rows
        for position, token_id in enumerate(np.frombuffer(row["ids"], "<u4").tolist())
    )

    pieces_by_sequence = grouped(rows, "sequence_id", order=["offset"])
    for sequence in collect_rows(assemble_sequences(pieces_df, 7, limits)):
        n_padding = (
            0 if sequence["n_tokens"].bit_count() == 1 else 96 - sequence["n_tokens"]
        )
        content = b"".join(
            row["ids"] for row in pieces_by_sequence[sequence["sequence_id"]]
        )
        assert sequence["ids"] == content + b"\7\0\0\0" * n_padding


def test_pool_larger_than_estimated_is_packed_in_batches(spark):
    # Each digit is one token, so the token count is three times the estimate.
    pieces_df = pack_documents(
        documents(spark, [Doc(1, "7" * 2999)]),
        get_tokenizer_path(),
        2,
        SequenceLimits(10),
        pool_size=20,
    )
    assert pieces_df.agg(F.sum("length"), F.count_distinct("sequence_id")).first() == (
        3000,
        300,
    )


def test_packs_sample_documents_losslessly_with_high_utilization(spark):
    docs = pq.read_table(f"{get_sample_dir()}/documents.parquet")
    rows = collect_rows(packed_pieces(spark, get_sample_dir()))
    assert_contiguous(rows, SequenceLimits())
    pieces_by_doc = grouped(rows, "doc_id", order=["start"])
    for doc_id, text_ids in zip(
        docs["doc_id"].to_pylist(),
        reference_token_ids(docs["text"].to_pylist(), get_tokenizer_path()),
    ):
        ids = np.array([*text_ids, 2], "<u4")
        expected = [
            (start, zlib.crc32(ids[start : start + 4096]), len(ids))
            for start in range(0, len(ids), 4096)
        ]
        assert [
            (row["start"], row["ids_crc32"], row["doc_tokens"])
            for row in pieces_by_doc[doc_id]
        ] == expected
    assert sum(row["length"] for row in rows) >= 0.99 * 4096 * len(
        {row["sequence_id"] for row in rows}
    )
