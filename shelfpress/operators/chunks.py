"""Split each category into documents of nearly equal size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfpress.operators.ordering import count_block_rows, number_rows
from shelfpress.schemas import CATEGORY_KEY
from shelfpress.settings import ChunkingConfig
from shelfpress.workspace import materialize

# Positions are unique within a category, so this caps the rows of one category that a task ranks at a time.
POSITIONS_PER_BLOCK = 1024
# A single task sums a category's block sizes, so the number of blocks per category must be bounded.
MAX_BLOCKS = 1_000_000


def _div(dividend: Column, divisor: Column) -> Column:
    return F.call_function("div", dividend, divisor)


def assign_chunks(
    products: DataFrame, chunking: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Apply ``split_into_chunks`` to the products of each category, in listing order.

    Blocks are fixed position ranges unless a category could exceed ``MAX_BLOCKS``, in which case they are determined
    by sampling. Block sizes are computed once and reused for both this check and the ranking.
    """
    block = F.floor(F.col("item_pos") / POSITIONS_PER_BLOCK)
    block_sizes = materialize(count_block_rows(products, CATEGORY_KEY, block))
    block_count_bound = F.least(
        F.sum("n_rows"), F.max("_block") - F.min("_block") + 1
    ).alias("most_blocks")
    within_block_limit = (
        block_sizes.groupBy(*CATEGORY_KEY)
        .agg(block_count_bound)
        .filter(F.col("most_blocks") > MAX_BLOCKS)
        .isEmpty()
    )
    numbered = number_rows(
        products,
        CATEGORY_KEY,
        ["item_pos"],
        block if within_block_limit else None,
        sizes=block_sizes,
    )
    return split_into_chunks(numbered, chunking)


def split_into_chunks(
    numbered: DataFrame, chunking: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Replace the ``number_rows`` columns with each row's ``chunk``, ``chunk_pos`` and chunk size ``n_records``.

    A group's ``n`` rows are split, in order, into ``k`` contiguous chunks numbered from 0. The first
    ``n mod k`` chunks have one extra row.
    """
    n, rank = F.col("group_size"), F.col("rank")
    k = F.when(n <= chunking.small_category, chunking.small_count).otherwise(
        chunking.large_count
    )
    if chunking.max_rows is not None:
        k = F.greatest(k, _div(n + chunking.max_rows - 1, F.lit(chunking.max_rows)))
    base_size, n_large_chunks = _div(n, k), n % k
    in_large_chunk = rank < n_large_chunks * (base_size + 1)
    chunk_size = F.when(in_large_chunk, base_size + 1).otherwise(base_size)
    # Subtract the extra row of each large chunk so that all preceding chunks can be treated as base-sized.
    adjusted_rank = F.when(in_large_chunk, rank).otherwise(rank - n_large_chunks)
    fields = {
        "chunk": _div(adjusted_rank, chunk_size).cast("int"),
        "chunk_pos": adjusted_rank % chunk_size,
        "n_records": chunk_size,
    }
    return numbered.withColumns(fields).drop("rank", "group_size")
