"""Skew-resistant lookup joins, used in place of one request per item."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfpress.session import get_shuffle_partitions

MAX_SALTS = 1024
# Hot key threshold: a single task can still join one payload to this many rows.
HOT_ROWS = 10_000
MAX_HOT_KEYS = 1000
# Bloom filter size in 64-bit words. With ten million keys, the false positive rate is about one in fifteen.
FILTER_WORDS = 1 << 20
_SALT = "_salt"


def salted_join(
    df: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    spread_by: Sequence[str],
    how: str = "left",
    load: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Compute ``df.join(load(table), on, how)`` as a left or inner join, salted to handle skewed join keys.

    Each row of ``df`` gets a salt hashed from its ``spread_by`` columns, and each ``table`` row is replicated
    once per salt that occurs with its key. A rare key is copied once, a hot key is spread over up to
    ``MAX_SALTS`` tasks, and no broadcast is needed. Adaptive query execution (AQE) would not handle this skew:
    it skips joins where one side comes directly from an aggregate, and it detects skew from input size
    rather than from the size of the output payloads.

    ``load`` applies expensive transformations, such as parsing, to ``table``. It sees only the keys in ``df``,
    once each, and must pass unknown columns through. ``df`` is read twice and should be cheap to compute.
    """
    on = list(on)
    n_salts = min(get_shuffle_partitions(df.sparkSession), MAX_SALTS)
    salted = df.withColumn(
        _SALT, F.pmod(F.xxhash64(*spread_by), F.lit(n_salts)).cast("short")
    )
    salts_by_key = salted.groupBy(*on).agg(F.collect_set(_SALT).alias(_SALT))
    matched = table.join(salts_by_key, on)
    if load is not None:
        matched = load(matched)
    return salted.join(
        matched.withColumn(_SALT, F.explode_outer(_SALT)), [*on, _SALT], how
    ).drop(_SALT)


def salted_payload_join(
    df: DataFrame, table: DataFrame, on: Sequence[str], spread_by: Sequence[str]
) -> DataFrame:
    """Inner join to a table of large rows that was aggregated on the join keys, salting only the hot keys.

    A full ``salted_join`` would reshuffle every payload. Instead, hot keys are salted in a separate pass over the
    table, and all other keys reuse the aggregate's partitioning. A key outside the top ``MAX_HOT_KEYS`` hot keys
    uses the plain join, where it has at most ``HOT_ROWS`` rows or less than a thousandth of all rows.
    """
    key_hash = F.xxhash64(*on)
    hot_key_counts = (
        df.groupBy(key_hash.alias("digest")).count().filter(F.col("count") > HOT_ROWS)
    )
    hot_hashes = [
        row.digest for row in hot_key_counts.orderBy(F.desc("count")).take(MAX_HOT_KEYS)
    ]
    if not hot_hashes:
        return df.join(table, list(on))
    is_hot = key_hash.isin(hot_hashes)
    hot_joined = salted_join(
        df.filter(is_hot), table.filter(is_hot), on, spread_by, "inner"
    )
    return df.filter(~is_hot).join(table, list(on)).unionByName(hot_joined)


def prefilter_captures(
    captures: DataFrame, keys_df: DataFrame, on: Sequence[str], how: str = "left_semi"
) -> DataFrame:
    """Drop most captures whose key is not in ``keys_df``, without shuffling them. ``left_anti`` returns the dropped rows.

    This keeps a run for one shop from shuffling or parsing other shops' payloads. The keys are hashed into a
    blocked Bloom filter, each setting three bits of one word, so at most ``FILTER_WORDS`` rows are broadcast.
    A saturated filter only yields more false positives; correctness never depends on this step.
    """
    key_hash = F.xxhash64(*on)
    one = F.lit(1).cast("long")
    word_index = F.pmod(key_hash, F.lit(FILTER_WORDS))
    bit_positions = (
        (F.shiftrightunsigned(key_hash, shift) % 64).cast("int")
        for shift in (46, 52, 58)
    )
    mask = reduce(
        lambda a, b: a.bitwiseOR(b),
        (F.call_function("shiftleft", one, pos) for pos in bit_positions),
    )
    bloom_filter = F.broadcast(
        keys_df.groupBy(word_index.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
    )
    return captures.join(
        bloom_filter,
        (word_index == F.col("_word")) & (mask.bitwiseAND(F.col("_bits")) == mask),
        how,
    )
