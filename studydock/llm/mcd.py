"""Per-group minimum covariance determinant (MCD) estimation using DataFrame operations.

The fit is initialized from medians and interquartile ranges. Each concentration step then computes
the mean and covariance of the points nearest to the previous estimate, which lowers the determinant
(Rousseeuw and Van Driessen, 1999). A variance floor keeps the matrix nonsingular when most points
have the same value in a coordinate (Boudt, Rousseeuw, Vanduffel and Verdonck, 2020).

Each step is one aggregation: moments are summed per group and narrow distance bucket (`shell`),
then accumulated in order of increasing distance. No task has to hold all of a group's points, only
a few hundred partial sums.

Points have a group key, `scope`, and coordinates x0, x1, ... Models have `scope`, the means
m0, m1, ... and the upper triangle of the precision (inverse covariance) matrix as p0_0, p0_1, ...
"""

import math
from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studydock.llm.frames import broadcast_if_small
from studydock.operators.frames import union
from studydock.sources.scratch import Scratch

# Number of distance buckets per unit of log(1 + squared distance).
SHELLS = 32

# A group has converged when a step lowers its log-determinant by less than this.
TOLERANCE = 0.01

_NORMAL_INTERQUARTILE_RANGE = 1.349


def fit(
    points: DataFrame, min_stds: Sequence[float], support: float, scratch: Scratch
) -> DataFrame:
    """Fit one model per scope to the most tightly clustered `support` fraction of its points.

    `min_stds` holds the minimum standard deviation per dimension. Coordinates should be quantized
    to binary fractions, which bounds the memory used by exact quartiles and makes sums independent
    of row order.
    """
    active = scratch.materialize(_start(points, min_stds))
    converged = []
    while not converged or not active.isEmpty():
        models = scratch.materialize(
            _run_concentration_step(points, active, min_stds, support)
        )
        converged.append(models.filter(F.col("gain") < TOLERANCE))
        active = models.filter(F.col("gain") >= TOLERANCE)
    return union(converged).drop("gain")


def squared_distance(dimensions: int) -> Column:
    """Return the squared Mahalanobis distance for rows with both point and model columns."""
    terms = (
        f"{1 + (i != j)} * p{i}_{j} * (x{i} - m{i}) * (x{j} - m{j})"
        for i, j in _upper_triangle_indices(dimensions)
    )
    return F.abs(F.expr(" + ".join(terms)))


def chi_square_quantile(probability: float, dof: int) -> float:
    """Return the squared distance covering the given fraction of normally distributed points."""
    low, high = 0.0, 10.0 * dof + 100
    for _ in range(60):
        mid = (low + high) / 2
        low, high = (
            (mid, high) if _chi_square_cdf(mid, dof) < probability else (low, mid)
        )
    return low


def _chi_square_cdf(x: float, dof: int) -> float:
    shapes = (dof / 2 + term for term in range(1000))
    return sum(
        math.exp(shape * math.log(x / 2) - x / 2 - math.lgamma(shape + 1))
        for shape in shapes
    )


def _upper_triangle_indices(dimensions: int) -> list[tuple[int, int]]:
    return list(combinations_with_replacement(range(dimensions), 2))


def _start(points: DataFrame, min_stds: Sequence[float]) -> DataFrame:
    axes = range(len(min_stds))
    quartiles = points.groupBy("scope").agg(
        *(F.expr(f"percentile(x{i}, array(0.25, 0.5, 0.75)) AS q{i}") for i in axes)
    )

    def precision_expr(i: int) -> str:
        robust_std = f"(q{i}[2] - q{i}[0]) / {_NORMAL_INTERQUARTILE_RANGE}D"
        return f"1 / (pow({robust_std}, 2) + {min_stds[i] ** 2}D)"

    return quartiles.selectExpr(
        "scope",
        "double('inf') AS log_det",
        *(f"q{i}[1] AS m{i}" for i in axes),
        *(
            f"{precision_expr(i) if i == j else '0D'} AS p{i}_{j}"
            for i, j in _upper_triangle_indices(len(min_stds))
        ),
    )


def _run_concentration_step(
    points: DataFrame, models: DataFrame, min_stds: Sequence[float], support: float
) -> DataFrame:
    axes = range(len(min_stds))
    cells = _upper_triangle_indices(len(min_stds))
    moments = {f"m{i}": f"x{i}" for i in axes} | {
        f"p{i}_{j}": f"x{i} * x{j}" for i, j in cells
    }
    bucket = F.floor(F.log1p(squared_distance(len(min_stds))) * SHELLS).alias("shell")
    bucket_sums = (
        points.join(broadcast_if_small(models), "scope")
        .groupBy("scope", "log_det", bucket)
        .agg(
            F.count("*").alias("n"),
            *(F.expr(f"sum({expr}) {name}") for name, expr in moments.items()),
        )
    )
    # The bucket that straddles the support cutoff gets a fractional weight.
    support_size = f"{support}D * sum(n) OVER (PARTITION BY scope)"
    n_closer = "sum(n) OVER (PARTITION BY scope ORDER BY shell) - n"
    means = (
        bucket_sums.withColumn(
            "share",
            F.expr(f"greatest(0, least(1, ({support_size} - ({n_closer})) / n))"),
        )
        .groupBy("scope", "log_det")
        .agg(
            *(
                F.expr(f"sum(share * {name}) / sum(share * n) {name}")
                for name in moments
            )
        )
    )
    # Consistency factor: corrects for the lower variance of a truncated normal distribution.
    correction = support / _chi_square_cdf(
        chi_square_quantile(support, len(axes)), len(axes) + 2
    )
    covariances = means.selectExpr(
        "scope",
        "log_det AS gain",
        *(f"m{i}" for i in axes),
        *(
            f"{correction}D * (p{i}_{j} - m{i} * m{j}) + {min_stds[i] ** 2 * (i == j)}D AS p{i}_{j}"
            for i, j in cells
        ),
    )
    return _invert_matrices(covariances, len(axes)).withColumn(
        "gain", F.expr("gain - log_det")
    )


def _invert_matrices(matrices: DataFrame, dimensions: int) -> DataFrame:
    """Invert each row's symmetric matrix using the sweep operator and add its `log_det`."""

    def cell(i: int, j: int) -> str:
        return f"p{min(i, j)}_{max(i, j)}"

    def sweep_expr(i: int, j: int, pivot: int) -> str:
        if pivot in (i, j):
            return f"{-1 if i == j else cell(i, j)} / {cell(pivot, pivot)}"
        return (
            f"{cell(i, j)} - {cell(i, pivot)} * {cell(pivot, j)} / {cell(pivot, pivot)}"
        )

    cells = _upper_triangle_indices(dimensions)
    passthrough_cols = [name for name in matrices.columns if not name.startswith("p")]
    matrices = matrices.withColumn("log_det", F.lit(0.0))
    for pivot in range(dimensions):
        sign = "-" if pivot == dimensions - 1 else ""
        matrices = matrices.selectExpr(
            *passthrough_cols,
            f"log_det + ln({cell(pivot, pivot)}) AS log_det",
            *(f"{sign}({sweep_expr(i, j, pivot)}) AS {cell(i, j)}" for i, j in cells),
        )
    return matrices
