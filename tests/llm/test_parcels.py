"""Test that records are routed to their blocks intact and in order, with bounded fan-in per task."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from shelfpress.llm.link_lists import to_records
from shelfpress.llm.parcels import (
    Mailbox,
    answer,
    assign_blocks,
    count_records,
    run_superstep,
    tree_merge,
    rows_to_messages,
    messages_to_rows,
)

PAIR_DTYPE = np.dtype([("key", "<i8"), ("value", "<f8")])


def make_sequential_parcels(spark, n_records: int, n_blocks: int):
    def batch_to_records(batch: pa.RecordBatch) -> np.ndarray:
        keys = batch["id"].to_numpy()
        return to_records(PAIR_DTYPE, keys, keys / 7)

    return rows_to_messages(
        spark.range(-5, n_records - 5, numPartitions=3),
        "pairs",
        batch_to_records,
        n_blocks,
    )


def test_routes_records_to_blocks_by_key(spark):
    def keep_local_records(mailbox: Mailbox) -> None:
        pairs = mailbox.read("pairs", PAIR_DTYPE)
        mailbox.keep("own", pairs[assign_blocks(pairs["key"], 4) == mailbox.block])
        mailbox.keep("none", mailbox.read("unsent", PAIR_DTYPE))

    result_df = run_superstep(
        keep_local_records, 4, make_sequential_parcels(spark, 20_000, 4)
    )
    assert sorted(messages_to_rows(result_df, PAIR_DTYPE).collect()) == [
        (key, key / 7) for key in range(-5, 19_995)
    ]
    assert count_records(result_df, "none") == 0


def test_record_order_is_independent_of_message_order(spark):
    pairs = to_records(PAIR_DTYPE, np.arange(9000), 0.5)
    received = []
    messages = answer(
        lambda mailbox: mailbox.keep("pairs", pairs),
        make_sequential_parcels(spark, 1, 1).toArrow(),
    )
    answer(
        lambda mailbox: received.append(mailbox.read("pairs", PAIR_DTYPE)),
        messages[::-1],
    )
    assert len(messages) > 5 and np.array_equal(received[0], pairs)


def test_tree_merge_bounds_fan_in(spark):
    def send_count(mailbox: Mailbox) -> None:
        mailbox.send(
            "counts",
            to_records(PAIR_DTYPE, [len(mailbox.read("pairs", PAIR_DTYPE))], 0),
            np.zeros(1, int),
        )

    def merge_counts(mailbox: Mailbox) -> None:
        counts = mailbox.read("counts", PAIR_DTYPE)
        mailbox.keep(
            "counts",
            to_records(
                PAIR_DTYPE,
                [counts["key"].sum()],
                max(len(counts), counts["value"].max()),
            ),
        )

    counts_df = run_superstep(send_count, 20, make_sequential_parcels(spark, 1000, 20))
    assert messages_to_rows(
        run_superstep(merge_counts, 1, tree_merge(merge_counts, counts_df, 20, 3)),
        PAIR_DTYPE,
    ).collect() == [(1000, 3)]
