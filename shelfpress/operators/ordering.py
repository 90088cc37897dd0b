"""Skew-resistant row numbering, lead/lag and run numbering within ordered groups of any size.

A plain window sorts each group in one task, which fails when one category or article holds a third of a
table. Here the rows are range-partitioned by group key and sort key, so a large group spans many blocks.
Blocks are processed independently, and the group-wide window sees only one summary row per group and block.

``keys`` must not be null, and ``order`` must be unique within each group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfpress.workspace import materialize


def _assign_range_blocks(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add ``_block``, the row's range partition id, and ``_place``, a consecutive index within that block.

    Range boundaries are sampled, so the result is materialized to ensure every consumer sees the same blocks.
    """
    ordered = rows.repartitionByRange(*keys, *order).sortWithinPartitions(*keys, *order)
    return materialize(
        ordered.withColumns(
            {
                "_block": F.spark_partition_id(),
                "_place": F.monotonically_increasing_id(),
            }
        )
    )


def count_block_rows(rows: DataFrame, keys: Sequence[str], block: Column) -> DataFrame:
    """Return the row count, ``n_rows``, for each group and ``_block``."""
    return rows.groupBy(*keys, block.alias("_block")).agg(F.count("*").alias("n_rows"))


def number_rows(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    block: Column | None = None,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Add each row's zero-based ``rank`` within its group, and the ``group_size``.

    If the distribution of ``order`` is known, pass a ``block`` expression that is non-decreasing in that order.
    This avoids sampling and materialization, and the rows are shuffled only once. If the output of
    ``count_block_rows`` is also available, pass it as ``sizes`` to avoid recounting the rows.
    """
    if block is None:
        blocks = _assign_range_blocks(rows, keys, order)
        first_position = F.min("_place").alias("first_place")
        summaries = blocks.groupBy(*keys, "_block").agg(
            F.count("*").alias("n_rows"), first_position
        )
    else:
        block_window = Window.partitionBy(*keys, "_block").orderBy(*order)
        blocks = rows.withColumn("_block", block).withColumn(
            "_place", F.row_number().over(block_window)
        )
        summaries = (
            count_block_rows(rows, keys, block) if sizes is None else sizes
        ).withColumn("first_place", F.lit(1))
    group_window = Window.partitionBy(*keys)
    n_preceding_rows = F.sum("n_rows").over(group_window.orderBy("_block")) - F.col(
        "n_rows"
    )
    offsets = summaries.select(
        *keys,
        "_block",
        (n_preceding_rows - F.col("first_place")).alias("_offset"),
        F.sum("n_rows").over(group_window).alias("group_size"),
    )
    return blocks.join(offsets, [*keys, "_block"]).select(
        *rows.columns, (F.col("_place") + F.col("_offset")).alias("rank"), "group_size"
    )


def number_runs(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], state: Sequence[str]
) -> DataFrame:
    """Add ``run``, which starts at 1 in each group and increments whenever the ``state`` columns change."""
    block_window = Window.partitionBy(*keys, "_block").orderBy("_place")
    current_state = F.struct(*state)
    change_count = F.count_if(
        F.lag(current_state).over(block_window) != current_state
    ).over(block_window)
    blocks = _assign_range_blocks(rows, keys, order).withColumn(
        "_changes", change_count
    )

    summaries = blocks.groupBy(*keys, "_block").agg(
        F.min_by(current_state, "_place").alias("first_state"),
        F.max_by(current_state, "_place").alias("last_state"),
        F.max("_changes").alias("n_changes"),
    )
    group_window = Window.partitionBy(*keys).orderBy("_block")
    starts_new_run = (
        ~F.col("first_state").eqNullSafe(F.lag("last_state").over(group_window))
    ).cast("long")
    first_run = F.sum(starts_new_run + F.col("n_changes")).over(group_window) - F.col(
        "n_changes"
    )
    offsets = summaries.select(*keys, "_block", first_run.alias("_first_run"))
    return blocks.join(offsets, [*keys, "_block"]).select(
        *rows.columns, (F.col("_first_run") + F.col("_changes")).alias("run")
    )


def with_offset_columns(
    rows: DataFrame, keys: Sequence[str], index_col: str, offset: int, **columns: str
) -> DataFrame:
    """Add columns from the row whose ``index_col`` is greater by ``offset``, given as ``new_name="source_column"``.

    This implements ``lead`` or ``lag`` as a self-join on a consecutive index, which spreads a group over all tasks.
    """
    shifted = rows.select(
        *keys,
        (F.col(index_col) - offset).alias(index_col),
        *(F.col(old).alias(new) for new, old in columns.items()),
    )
    return rows.join(shifted, [*keys, index_col], "left")
