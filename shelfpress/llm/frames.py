"""DataFrame helpers shared by the corpus operators.

An operator works on a narrow projection of its input and adds its results at the end. Input columns therefore never
collide with intermediate columns, and an input column that shares a name with an output column is overwritten.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import wraps
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfpress.operators.lookup import salted_join
from shelfpress.workspace import stage

MAX_BROADCAST_ROWS = 100_000
_BINS_PER_DOUBLING = 8
DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def digest(*values: Column | str) -> Column:
    """Hash short values into a 16-byte digest. Nulls are hashed like any other value, so it is a null-safe join key."""
    return F.unhex(
        F.md5(
            F.to_json(
                F.array(*(F.struct(value) for value in map(_cast_to_string, values)))
            )
        )
    )


def _cast_to_string(value: Column | str) -> Column:
    return (
        (F.col(value) if isinstance(value, str) else value)
        .cast("string")
        .alias("value")
    )


def document_key(*extra_cols: str) -> Column:
    """Build a key that distinguishes documents with a null or duplicate ``doc_id`` and avoids skew from equal texts."""
    return digest("doc_id", F.xxhash64("text"), *extra_cols)


def unique_column_name(df: DataFrame, prefix: str) -> str:
    """Return a column name that does not exist in ``df``."""
    existing = {name.lower() for name in df.columns}
    return next(
        name for suffix in count() if (name := f"_{prefix}{suffix}") not in existing
    )


def _flatten_struct(df: DataFrame, struct: str) -> DataFrame:
    return df.withColumns(
        {name: F.col(struct)[name] for name in df.schema[struct].dataType.names}
    ).drop(struct)


def evaluate_once(value: Column) -> Column:
    """Prevent the optimizer from inlining an expensive expression into downstream filters and loops."""
    return F.explode(F.array(value))


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Evaluate an expensive struct once and add its fields as columns."""
    name = unique_column_name(df, "fields")
    return _flatten_struct(df.withColumn(name, evaluate_once(struct)), name)


def join_fields(df: DataFrame, key: Column, results: DataFrame) -> DataFrame:
    """Left-join the columns of ``results``, which must be unique by ``key``. Unmatched rows get nulls."""
    key_name = unique_column_name(df, "key")
    struct_name = unique_column_name(df, "fields")
    packed = results.select(
        F.col("key").alias(key_name),
        F.struct(*results.drop("key").columns).alias(struct_name),
    )
    return _flatten_struct(
        df.withColumn(key_name, key).join(packed, key_name, "left").drop(key_name),
        struct_name,
    )


def keeping_columns(step: Stage) -> Stage:
    """Wrap a pipeline stage so it returns its input columns. Extra columns pass through under temporary names."""

    @wraps(step)
    def wrapper(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        names = [
            name if name in DOCUMENT_COLUMNS else f"_extra{index}"
            for index, name in enumerate(docs.columns)
        ]
        return step(spark, docs.toDF(*names), sf_dir).select(names).toDF(*docs.columns)

    return wrapper


class MaterializedTextStats:
    """A struct of per-text statistics, computed in one pass and materialized without the text for repeated reads."""

    def __init__(self, docs: DataFrame, struct: Column):
        self._key = unique_column_name(docs, "row")
        self._fields = unique_column_name(docs, "measures")
        with_stats = docs.withColumns(
            {self._key: F.monotonically_increasing_id(), self._fields: struct}
        )
        self._stored = stage(with_stats.drop("text"))

    @property
    def rows(self) -> DataFrame:
        """The struct's fields, with a ``key`` that is unique even across duplicate rows."""
        return self._stored.select(F.col(self._key).alias("key"), f"{self._fields}.*")

    def report(self, fields: Sequence[str], results: DataFrame) -> DataFrame:
        """Return every document without its text, with the given struct ``fields`` and ``results`` joined by key."""
        selected = F.struct(*(F.col(self._fields)[name].alias(name) for name in fields))
        docs = _flatten_struct(
            self._stored.withColumn(self._fields, selected), self._fields
        )
        return join_fields(docs, F.col(self._key), results).drop(self._key)


def broadcast_or_salted_join(
    df: DataFrame,
    lookup: DataFrame,
    on: str,
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join a materialized table of small, fixed-width rows: by broadcast if it has few rows, else with salted keys."""
    if lookup.count() <= MAX_BROADCAST_ROWS:
        return df.join(F.broadcast(lookup), on, how)
    return salted_join(df, lookup, [on], spread_by, how)


def with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value: Column,
    name: str,
) -> DataFrame:
    """Add column ``name`` with the sum of ``value`` over the preceding rows of each group, for groups of any size.

    Rows are range-partitioned into blocks and summed per block. Only the first group in a block can have started in
    an earlier one, so the broadcast table of carry-over sums has at most one row per block.
    ``keys`` must not be null.
    """
    blocks = stage(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_block", F.spark_partition_id()
        )
    )
    block_sums = blocks.groupBy(*keys, "_block").agg(F.sum(value).alias("total"))
    preceding_blocks = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry_over = block_sums.select(
        *keys, "_block", F.sum("total").over(preceding_blocks).alias("_carried")
    ).dropna()
    preceding_rows = (
        Window.partitionBy(*keys, "_block")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    total = F.coalesce("_carried", F.lit(0)) + F.coalesce(
        F.sum(value).over(preceding_rows), F.lit(0)
    )
    return blocks.join(F.broadcast(carry_over), [*keys, "_block"], "left").select(
        *df.columns, total.alias(name)
    )


def top_by_count(counts: DataFrame, limit: int) -> DataFrame:
    """Return at most ``limit`` rows with the highest ``count``. Nearly equal counts are kept or dropped together.

    The threshold comes from a log-scale histogram of the counts, which has at most a few hundred rows, so the table
    itself is neither sorted nor shuffled.
    """
    histogram = counts.groupBy(F.floor(F.log2("count") * _BINS_PER_DOUBLING)).agg(
        F.max("count"), F.count("*")
    )
    for _, max_count, n_rows in sorted(histogram.collect(), reverse=True):
        if (limit := limit - n_rows) < 0:
            return counts.filter(F.col("count") > max_count)
    return counts
