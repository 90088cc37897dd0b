"""Test hierarchical best-fit packing against the tokenizer and a reference packer on sample and synthetic data."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
from tokenizers import Tokenizer

from shelfpress.llm.best_fit import (
    PackingTreeConfig,
    assign_best_fit_bins,
    split_documents,
    pack_best_fit,
)
from shelfpress.llm.queries import best_fit_pieces, get_tokenizer_path
from tests.llm.corpus import (
    Doc,
    documents,
    create_df,
    huge_text,
    make_edge_case_docs,
    get_sample_dir,
    read_sample_table,
    add_conflicting_columns,
)


def reference_best_fit(lengths, capacity):
    bin_sizes, assignments = [], []
    for length in lengths:
        candidate_bins = [
            bin_id for bin_id, size in enumerate(bin_sizes) if size + length <= capacity
        ]
        best_bin = max(
            candidate_bins, key=bin_sizes.__getitem__, default=len(bin_sizes)
        )
        bin_sizes += [0] * (not candidate_bins)
        assignments.append((best_bin, bin_sizes[best_bin]))
        bin_sizes[best_bin] += length
    return assignments


def count_reference_bins(lengths, capacity):
    return len(
        {
            bin_id
            for bin_id, _ in reference_best_fit(sorted(lengths, reverse=True), capacity)
        }
    )


def reference_chunks(docs, capacity):
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    for doc_id, text in docs:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for chunk_index, start in enumerate(range(0, len(token_ids), capacity)):
            chunk = token_ids[start : start + capacity]
            yield doc_id, chunk_index, start, len(chunk), chunk.tobytes()


def get_validated_sequence_sizes(chunks, capacity):
    """Return the size of each sequence, asserting that its chunks are contiguous and fit within the capacity."""
    sequences = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        sequences[chunk.sequence_id].append(chunk)
    sizes = []
    for sequence_chunks in sequences.values():
        *offsets, size = accumulate(
            (chunk.length for chunk in sequence_chunks), initial=0
        )
        assert [
            chunk.offset for chunk in sequence_chunks
        ] == offsets and size <= capacity
        sizes.append(size)
    return sizes


def test_assigns_each_item_to_fullest_bin_that_fits():
    rng = random.Random(4)
    for _ in range(300):
        lengths = rng.choices(range(1, 21), k=rng.randrange(60))
        assert list(assign_best_fit_bins(lengths, 20)) == reference_best_fit(
            lengths, 20
        )


def test_job_preserves_token_ids_and_matches_reference_sequence_count(spark):
    docs = [
        (row["doc_id"], row["text"])
        for row in read_sample_table("documents").to_pylist()
    ]
    result_df = best_fit_pieces(spark, get_sample_dir())
    assert result_df.columns == [
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
    ]
    assert [dtype for _, dtype in result_df.dtypes] == ["bigint", "int"] + [
        "bigint"
    ] * 5
    chunks = result_df.collect()
    expected = [
        (*chunk[:4], zlib.crc32(chunk[4])) for chunk in reference_chunks(docs, 4096)
    ]
    assert Counter(chunk[:5] for chunk in chunks) == Counter(expected)
    assert len(get_validated_sequence_sizes(chunks, 4096)) == count_reference_bins(
        [chunk.length for chunk in chunks], 4096
    )


def test_deep_packing_tree_preserves_token_ids_of_edge_case_rows(spark):
    boundary_docs = [Doc(n_words, "a " * n_words) for n_words in (255, 256, 511, 512)]
    docs = [
        *make_edge_case_docs(),
        *boundary_docs,
        Doc(1, huge_text()),
        Doc(2, "a <|endoftext|> b<|StartOfText|>"),
    ]
    config = PackingTreeConfig(capacity=256, node_items=200, fan_in=3)
    chunks = pack_best_fit(
        split_documents(documents(spark, docs), get_tokenizer_path(), 1, 256), config
    ).collect()
    assert Counter(chunk[:5] for chunk in chunks) == Counter(
        reference_chunks((doc[:2] for doc in docs), 256)
    )
    assert sum(size <= 128 for size in get_validated_sequence_sizes(chunks, 256)) <= 1


@pytest.mark.parametrize(
    "lengths",
    [[1] * 900, [510] * 900, sorted(random.Random(5).choices(range(1, 400), k=900))],
    ids=["all bins go up", "no bins can merge", "sorted"],
)
def test_hierarchical_bin_count_is_close_to_single_node_packing(spark, lengths):
    config = PackingTreeConfig(capacity=1000, node_items=100, fan_in=3)
    chunks = pack_best_fit(
        add_conflicting_columns(create_df(spark, zip(lengths), "length int")), config
    ).collect()
    assert (
        sorted(chunk.length for chunk in chunks) == lengths
        and chunks[0].key == chunks[0]["_row0"] == "mine"
    )
    assert len(
        get_validated_sequence_sizes(chunks, 1000)
    ) <= 1.02 * count_reference_bins(lengths, 1000)


def test_empty_input_returns_no_chunks_and_invalid_lengths_raise(spark):
    assert (
        pack_best_fit(
            split_documents(documents(spark, []), get_tokenizer_path(), 1)
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="3 pieces"):
        pack_best_fit(create_df(spark, zip([None, 0, 5, 4097]), "length long"))
