"""Message passing between the blocks of a graph, with many fixed-width records packed into each row.

A link takes only a few bytes, far less than Spark's per-row overhead. Each task therefore batches its records into
*messages* by destination block, and a shuffle on ``block`` delivers messages of every ``kind`` to that block.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from shelfpress.llm.batches import run_starts

_MESSAGE_ARROW_SCHEMA = pa.schema(
    {
        "block": pa.int32(),
        "sender": pa.int32(),
        "kind": pa.string(),
        "first": pa.int64(),
        "n_records": pa.int64(),
        "records": pa.binary(),
    }
)
MESSAGE_SCHEMA = from_arrow_schema(_MESSAGE_ARROW_SCHEMA)
_MESSAGE_BYTES = 1 << 14
_BATCH_BYTES = 1 << 20


def splitmix_hash(values: np.ndarray, seed: int) -> np.ndarray:
    """Return a non-negative hash of each value, using the SplitMix64 constants."""
    mixed = values.astype(np.uint64) + seed * 0x9E3779B97F4A7C15 % 2**64
    mixed = (mixed ^ mixed >> 30) * 0xBF58476D1CE4E5B9
    mixed = (mixed ^ mixed >> 27) * 0x94D049BB133111EB
    return ((mixed ^ mixed >> 31) >> 1).view(np.int64)


def assign_blocks(nodes: np.ndarray, n_blocks: int) -> np.ndarray:
    return splitmix_hash(nodes, 0) % n_blocks


def _serialize_records(
    kind: str,
    records: np.ndarray,
    blocks: np.ndarray,
    sender: int | None,
    base_offset: int = 0,
) -> Iterator[pa.RecordBatch]:
    """Serialize records into messages grouped by destination block.

    Payloads are byte-transposed (all first bytes, then all second bytes, and so on) so that unused bytes compress well.
    """
    order = np.argsort(
        blocks.astype(np.min_scalar_type(blocks.max(initial=0))), kind="stable"
    )
    records_per_message, records_per_batch = (
        math.ceil(n_bytes / records.itemsize)
        for n_bytes in (_MESSAGE_BYTES, _BATCH_BYTES)
    )
    for batch_start in range(0, len(order), records_per_batch):
        indices = order[batch_start : batch_start + records_per_batch]
        data = records.take(indices).view(np.uint8).reshape(len(indices), -1)
        starts = run_starts(
            blocks[indices], np.arange(len(indices)) // records_per_message
        )
        sizes, receivers = np.diff(starts, append=len(indices)), blocks[indices[starts]]
        senders = receivers if sender is None else [sender] * len(starts)
        payloads = [
            data[start : start + size].T.tobytes() for start, size in zip(starts, sizes)
        ]
        offsets = base_offset + batch_start + starts
        yield pa.record_batch(
            [receivers, senders, [kind] * len(starts), offsets, sizes, payloads],
            schema=_MESSAGE_ARROW_SCHEMA,
        )


def _deserialize_records(
    payloads: Iterable[pa.BinaryScalar], dtype: np.dtype
) -> np.ndarray:
    parts = [
        np.frombuffer(payload.as_buffer(), np.uint8).reshape(dtype.itemsize, -1).T
        for payload in payloads
    ]
    data = np.empty((sum(map(len, parts)), dtype.itemsize), np.uint8)
    return np.concatenate([data[:0], *parts], out=data).view(dtype).ravel()


class Mailbox:
    """Holds the incoming messages for one ``block`` and collects its task's outgoing messages in ``sent``."""

    def __init__(self, messages: pa.Table, sender: int):
        headers = messages.drop_columns("records").append_column(
            "place", [np.arange(len(messages))]
        )
        self._labels = headers.sort_by(
            [("sender", "ascending"), ("first", "ascending")]
        )
        self._records = messages["records"]
        self._n_sent = 0
        self.block = messages["block"][0].as_py()
        self._sender = sender
        self.sent = []

    def read(self, kind: str, dtype: np.dtype) -> np.ndarray:
        """Return the records of ``kind``, ordered by sender and then by send order, regardless of shuffle order."""
        return _deserialize_records(
            (
                self._records[index]
                for index in self._of_kind(kind)["place"].to_pylist()
            ),
            dtype,
        )

    def senders(self, kind: str) -> np.ndarray:
        """Return the sender of each record of ``kind``, in the same order as ``read``."""
        headers = self._of_kind(kind)
        return np.repeat(headers["sender"].to_numpy(), headers["n_records"].to_numpy())

    def send(self, kind: str, records: np.ndarray, blocks: np.ndarray) -> None:
        self.sent += _serialize_records(
            kind, records, blocks, self._sender, self._n_sent
        )
        self._n_sent += len(records)

    def keep(self, kind: str, records: np.ndarray) -> None:
        self.send(kind, records, np.full(len(records), self.block))

    def _of_kind(self, kind: str) -> pa.Table:
        return self._labels.filter(pc.equal(self._labels["kind"], kind))


Superstep = Callable[[Mailbox], None]


def answer(step: Superstep, *tables: pa.Table, signed: str = "block") -> pa.Table:
    """Run ``step`` on one block's messages and return those it sends. ``signed`` names the column used as sender id."""
    messages = pa.concat_tables(
        table.select(_MESSAGE_ARROW_SCHEMA.names).cast(_MESSAGE_ARROW_SCHEMA)
        for table in tables
    )
    step(mailbox := Mailbox(messages, messages[signed][0].as_py()))
    pa.default_memory_pool().release_unused()
    return pa.Table.from_batches(mailbox.sent, _MESSAGE_ARROW_SCHEMA)


def filter_by_kind(messages: DataFrame, *kinds: str) -> DataFrame:
    return messages.where(F.col("kind").isin(*kinds))


def count_records(messages: DataFrame, kind: str) -> int:
    return filter_by_kind(messages, kind).agg(F.sum("n_records")).first()[0] or 0


def run_superstep(step: Superstep, n_blocks: int, *messages: DataFrame) -> DataFrame:
    """Run ``step`` on every block that has messages, using one task per block."""

    def process_block(table: pa.Table) -> pa.Table:
        return answer(step, table)

    partitioned = reduce(DataFrame.unionByName, messages).repartitionById(
        n_blocks, "block"
    )
    return partitioned.groupBy("block").applyInArrow(process_block, MESSAGE_SCHEMA)


def tree_merge(
    merge_step: Superstep, messages: DataFrame, n_senders: int, fan_in: int
) -> DataFrame:
    """Tree-reduce each block's messages until no task receives input from more than ``fan_in`` senders."""

    def merge_group(table: pa.Table) -> pa.Table:
        return answer(merge_step, table, signed="sender")

    while n_senders > fan_in:
        n_senders = math.ceil(n_senders / fan_in)
        groups = messages.withColumn("sender", F.col("sender") % n_senders).groupBy(
            "block", "sender"
        )
        messages = groups.applyInArrow(merge_group, MESSAGE_SCHEMA)
    return messages


def rows_to_messages(
    df: DataFrame,
    kind: str,
    convert: Callable[[pa.RecordBatch], np.ndarray],
    n_blocks: int,
) -> DataFrame:
    """Build records from rows with ``convert`` and serialize them into messages, hash-partitioned by first field."""

    def serialize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for records in map(convert, batches):
            yield from _serialize_records(
                kind,
                records,
                assign_blocks(records[records.dtype.names[0]], n_blocks),
                None,
            )

    return df.mapInArrow(serialize_batches, MESSAGE_SCHEMA)


def messages_to_rows(messages: DataFrame, dtype: np.dtype) -> DataFrame:
    """Deserialize messages into one row per record, with one column per field."""
    schema = pa.schema({name: pa.from_numpy_dtype(dtype[name]) for name in dtype.names})

    def deserialize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for records in (
            _deserialize_records(batch["records"], dtype) for batch in batches
        ):
            yield pa.record_batch(
                [np.ascontiguousarray(records[name]) for name in dtype.names],
                schema=schema,
            )

    return messages.mapInArrow(deserialize_batches, from_arrow_schema(schema))
