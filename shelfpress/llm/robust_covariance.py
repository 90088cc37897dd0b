"""Minimum-covariance-determinant estimates for many groups at once (Rousseeuw and Van Driessen, 1999), natively.

The estimate is the mean and covariance of the tightest part of a group. A concentration step takes the rows nearest
to the current estimate and computes theirs; the determinant falls until that part stops changing. Two starts are
followed side by side, the whole group and a ball around its median, and the smaller determinant wins.

A step is one aggregation into narrow rings of distance, so a group of any size shrinks to a few hundred rows before
the shuffle. One is added to every variance, which keeps constant features from making a matrix singular: callers
scale a feature so that a difference of one is too small to matter.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations_with_replacement
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfpress.llm.frames import broadcast_or_salted_join, evaluate_once
from shelfpress.workspace import stage

_BINS_PER_DOUBLING = 16
_TOLERANCE = 0.01


def chi_square_quantile(probability: float, freedom: int) -> float:
    """By Wilson and Hilferty: the cube root of a chi-square variable is nearly normal."""
    return freedom * _wilson_hilferty_normal(freedom).inv_cdf(probability) ** 3


def _wilson_hilferty_normal(freedom: int) -> NormalDist:
    return NormalDist(1 - 2 / (9 * freedom), (2 / (9 * freedom)) ** 0.5)


def _upper_triangle_indices(size: int) -> list[tuple[int, int]]:
    return list(combinations_with_replacement(range(size), 2))


def squared_mahalanobis(size: int) -> Column:
    """The squared Mahalanobis distance of ``x`` from ``centre`` under the flat matrix ``precision``."""
    terms = (
        f"{1 + (i != j)} * precision[{i * size + j}] * (x[{i}] - centre[{i}]) * (x[{j}] - centre[{j}])"
        for i, j in _upper_triangle_indices(size)
    )
    return F.greatest(F.expr(" + ".join(terms)), F.when(F.isnotnull("centre"), 0.0))


def _invert_matrix(matrix: Column, size: int) -> Column:
    """The ``precision`` and ``log_det`` of a flat positive-definite matrix, by Gauss-Jordan elimination in place."""

    def eliminate(state: Column, pivot: Column) -> Column:
        cells = state["precision"]
        head = cells[pivot * (size + 1)]

        def updated(value: Column, place: Column) -> Column:
            row = (place / size).cast("int")
            column = place % size
            return (
                F.when((row == pivot) & (column == pivot), 1 / head)
                .when(row == pivot, value / head)
                .when(column == pivot, -value / head)
                .otherwise(
                    value
                    - cells[row * size + pivot] * cells[pivot * size + column] / head
                )
            )

        log_det = state["log_det"] + F.log(head)
        return F.struct(
            F.transform(cells, updated).alias("precision"), log_det.alias("log_det")
        )

    start = F.struct(matrix.alias("precision"), F.lit(0.0).alias("log_det"))
    return F.aggregate(F.lit(list(range(size))), start, eliminate)


class _MomentExpressions:
    """The expressions for sums of rows and for the estimate that they give. They are built once for all steps."""

    def __init__(self, size: int, inflation: float):
        terms = {"n": "1D"} | {f"s{i}": f"x[{i}]" for i in range(size)}
        terms |= {
            f"s{i}_{j}": f"x[{i}] * x[{j}]" for i, j in _upper_triangle_indices(size)
        }
        self.sums = [F.expr(f"sum({term}) AS {name}") for name, term in terms.items()]
        self.weighted = [F.expr(f"sum(weight * {name}) AS {name}") for name in terms]
        cells = (
            f"{inflation}D * (s{min(i, j)}_{max(i, j)} - s{i} * s{j} / n) / n + {int(i == j)}"
            for i in range(size)
            for j in range(size)
        )
        self._centre = F.expr(
            f"array({', '.join(f's{i} / n' for i in range(size))}) AS centre"
        )
        self._inverse = evaluate_once(
            _invert_matrix(F.expr(f"array({', '.join(cells)})"), size)
        ).alias("inverse")

    def estimates(self, sums: DataFrame) -> DataFrame:
        inverted = sums.select("group", "start", self._centre, self._inverse)
        return inverted.select("group", "start", "centre", "inverse.*")


def fit_robust_covariance(points: DataFrame, size: int, support: float) -> DataFrame:
    """The robust ``centre`` and ``precision`` of each ``group`` of ``points``, which have a ``key`` and a vector ``x``.

    The tightest part is the share ``support`` of a group. Its covariance is scaled up to that of a whole normal
    population. A start is followed until its determinant, which is at least one, stops falling by a hundredth.
    """
    edge = chi_square_quantile(support, size)
    moments = _MomentExpressions(
        size,
        support / _wilson_hilferty_normal(size + 2).cdf((edge / (size + 2)) ** (1 / 3)),
    )
    medians = F.array(*(F.median(F.round(F.col("x")[i], 1)) for i in range(size)))
    whole = stage(points.groupBy("group").agg(*moments.sums, medians.alias("medians")))
    identity = F.lit([float(i == j) for i in range(size) for j in range(size)])
    classical = moments.estimates(whole.withColumn("start", F.lit(0))).drop("log_det")
    starts = classical.union(whole.select("group", F.lit(1), "medians", identity))
    models = starts.withColumn("log_det", F.lit(float("inf")))

    ring = F.floor(F.log2(1 + squared_mahalanobis(size)) * _BINS_PER_DOUBLING).alias(
        "ring"
    )
    run = Window.partitionBy("group", "start")
    room = support * F.sum("n").over(run) - (
        F.sum("n").over(run.orderBy("ring")) - F.col("n")
    )
    # The outermost ring that is needed counts in part, so the part has exactly its share of the rows.
    weight = F.least(F.greatest(room / F.col("n"), F.lit(0.0)), F.lit(1.0))
    falling = F.col("log_det") < F.col("before") - _TOLERANCE
    settled = []
    while not settled or not models.isEmpty():
        rings = (
            broadcast_or_salted_join(points, models, "group", ["key"])
            .groupBy("group", "start", ring)
            .agg(*moments.sums)
        )
        sums = (
            rings.withColumn("weight", weight)
            .groupBy("group", "start")
            .agg(*moments.weighted)
        )
        before = models.select("group", "start", F.col("log_det").alias("before"))
        stepped = stage(
            moments.estimates(sums).join(before, ["group", "start"]).hint("rebalance")
        )
        settled.append(stepped.filter(~falling))
        models = stepped.filter(falling)
    best = F.min(F.struct("log_det", "start", "centre", "precision")).alias("best")
    winners = reduce(DataFrame.union, settled).groupBy("group").agg(best)
    return stage(winners.select("group", "best.centre", "best.precision"))
