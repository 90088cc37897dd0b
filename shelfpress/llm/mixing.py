"""Mixing sources to target weights by weighted fair queueing (Demers, Keshav and Shenker, 1989).

Each source is a queue of its shuffled documents. A document's virtual finish time is the size of its queue up to
and including it, divided by the source's target. Sorted by that time, every stretch of the mix holds the sources
in the target proportions. Only keys and sizes are sorted; all steps are native.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfpress.llm.frames import (
    broadcast_or_salted_join,
    digest,
    document_key,
    join_fields,
    with_running_total,
    unique_column_name,
    with_struct_fields,
)
from shelfpress.llm.text import indices, word_count
from shelfpress.workspace import stage


def assign_cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """A ``weight`` for each ``source``: the pattern over and over, along the sources by code point, null last."""
    sources = stage(
        docs.select(
            F.col("source").cast("string"), F.isnull("source").alias("unnamed")
        ).distinct()
    )
    ranked = with_running_total(sources, [], ["unnamed", "source"], F.lit(1), "rank")
    weights = F.array(*(F.lit(float(weight)) for weight in pattern))
    return ranked.select(
        "source", weights[F.col("rank") % len(pattern)].alias("weight")
    )


def _targets(sources: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Share the budget by ``weight``; what a source cannot give in ``max_epochs`` is shared among the others.

    ``level`` is the size that one unit of weight gets. Each pass raises it by the excess of the full sources.
    """
    supply = F.col("source_size") * max_epochs
    level = 0.0
    n_full = None
    while True:
        full = F.col("weight") * level >= supply
        totals = sources.agg(
            F.count_if(full),
            F.sum(F.when(full, supply)),
            F.sum(F.when(~full, F.col("weight"))),
        )
        now_full, given, open_weight = totals.first()
        if now_full == n_full or not open_weight:
            return sources.select(
                "queue",
                "source_size",
                F.least(supply, F.col("weight") * level).alias("target"),
            )
        n_full = now_full
        level = max(level, (budget - (given or 0)) / open_weight)


def _build_schedule(
    items: DataFrame, budget: float, seed: int, cut_last: bool
) -> DataFrame:
    """The ``key``, ``position`` and ``size`` of every turn that an item gets before the budget is used up."""
    epochs = F.explode(
        indices(F.ceil(F.try_divide("target", "source_size")).cast("int"))
    )
    turns = items.filter(F.col("load") > 0).select(
        "key", "queue", "size", "load", "target", epochs.alias("epoch")
    )
    shuffled = turns.withColumn("draw", F.xxhash64("key", "epoch", F.lit(seed)))
    queued = with_running_total(
        shuffled, ["queue"], ["epoch", "draw", "key"], F.col("load"), "served"
    )
    if cut_last:
        n_copies = F.expr("load div size")
        size = F.least("size", F.floor((F.col("target") - F.col("served")) / n_copies))
        queued = queued.withColumns({"size": size, "load": size * n_copies}).filter(
            F.col("size") > 0
        )
    finish = ((F.col("served") + F.col("load")) / F.col("target")).alias("finish")
    due = queued.filter(F.col("served") < F.col("target")).select(
        "key", "size", "load", "draw", finish
    )
    merged = with_running_total(
        due, [], ["finish", "draw", "key"], F.col("load"), "position"
    )
    return merged.filter(F.col("position") + F.col("load") <= budget).select(
        "key", "position", "size"
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: int = 3,
    size: Column | None = None,
    seed: int = 0,
    cut_last: bool = False,
) -> DataFrame:
    """Add to every document what a mix of ``share`` times the whole corpus takes of it.

    ``weights`` has a ``source`` and its ``weight``. ``size`` measures a document, by default in words. The results:

    * ``size``, ``source_size``, and the source's ``target``, which is at most ``max_epochs`` times its size;
    * ``positions``: for each time that the document is taken, how much of the mix comes before it;
    * ``taken``: how much of it the mix holds, repeats counted.

    Documents are taken whole, however long, so a source may miss its target by almost its largest one. With
    ``cut_last``, the document that crosses a source's target is taken in part, and every target is met but for
    rounding. The mix never exceeds the budget. Ties go by a seeded hash, so the result depends only on the rows.

    Null is a source like any other. A source without a positive weight and a null or empty text are never taken.
    Rows that agree in ``doc_id``, ``source`` and ``text`` all count, and move as one document with shared positions.
    An empty table gives an empty result. Other columns pass through, unless they have the name of a result.
    """
    key = document_key("source")
    queue = digest("source").alias("queue")
    size = F.greatest(
        (word_count(F.col("text")) if size is None else size).cast("long"), F.lit(0)
    )
    sized = docs.select(key.alias("key"), queue, size.alias("size"))
    items = stage(
        sized.groupBy("key", "queue").agg(
            F.max("size").alias("size"), F.sum("size").alias("load")
        )
    )

    wanted = (
        weights.filter(F.col("weight") > 0)
        .groupBy(queue)
        .agg(F.max("weight").cast("double").alias("weight"))
    )
    sizes = items.groupBy("queue").agg(F.sum("load").alias("source_size"))
    sources = stage(sizes.join(wanted, "queue", "left").fillna({"weight": 0.0}))
    budget = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    items = broadcast_or_salted_join(
        items, _targets(sources, budget, max_epochs), "queue", spread_by=["key"]
    )

    schedule = _build_schedule(items, budget, seed, cut_last).groupBy("key")
    turns = schedule.agg(
        F.sum("size").alias("taken"),
        F.sort_array(F.collect_list("position")).alias("positions"),
    )
    findings = items.join(turns, "key", "left").select(
        "key",
        "size",
        "source_size",
        "target",
        F.coalesce("taken", F.lit(0)).alias("taken"),
        F.coalesce("positions", F.array()).alias("positions"),
    )
    return join_fields(docs, key, findings)


def explode_mix(mixed: DataFrame) -> DataFrame:
    """The mix itself: each row of ``mix_sources`` once per time that it is taken, with the ``turn_size`` taken then.

    Sort by ``position`` to read it.
    """

    def turn(position: Column, number: Column) -> Column:
        turn_size = F.least("size", F.col("taken") - number * F.col("size"))
        return F.struct(position.alias("position"), turn_size.alias("turn_size"))

    name = unique_column_name(mixed, "turn")
    turns = mixed.withColumn(name, F.explode(F.transform("positions", turn)))
    return with_struct_fields(turns, F.col(name)).drop(name, "positions")
