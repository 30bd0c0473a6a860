"""Minimum covariance determinant (MCD) estimation for any number of groups at once, in pure Spark SQL.

Implements FAST-MCD (Rousseeuw and Van Driessen, 1999) with deterministic initialisation and a regularised covariance.
A concentration step (C-step) refits a model to its nearest rows, which reduces its determinant. A model is a row with
a ``group``, a ``centre`` and the lower Cholesky ``factor`` of the covariance, packed in row-major order.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockpulse.functions.statistics import weighted_mean, weighted_sum_of_squares
from dockpulse.llm.scratch import Materialiser
from dockpulse.operators.reuse import with_column_evaluated_once

_SHELLS_PER_DOUBLING = 8
_BINS_PER_FLOOR, _BINS_PER_DOUBLING = 4, 256
_REWEIGHTING_QUANTILE = 0.975
_CONVERGENCE_TOLERANCE = 0.02


def chi_square_quantile(probability: float, dof: int) -> float:
    low, high = 0.0, 200.0 + 10 * dof
    for _ in range(60):
        mid = (low + high) / 2
        low, high = (
            (mid, high) if _chi_square_cdf(mid, dof) < probability else (low, mid)
        )
    return high


def fit_mcd(
    points: DataFrame,
    std_floors: Sequence[float],
    materialise: Materialiser,
    support: float,
    max_steps: int,
) -> DataFrame:
    """Fit an MCD model to the vectors ``x`` of each ``group``, and return it with the group's row count ``n``.

    ``support`` is the fraction of each group used for the estimate. ``std_floors`` are standard deviations whose
    squares are added to the diagonal, so that a feature that is constant in most rows does not make the covariance
    singular. ``points`` is scanned on every step.

    C-steps run from two initial estimates, the median and the mean, until no determinant decreases by 2% or
    ``max_steps`` is reached. The model with the smaller determinant is then refitted to all of its inliers.
    """
    n_features = len(std_floors)
    models = materialise(_build_initial_models(points, std_floors))
    for _ in range(max_steps):
        models = materialise(
            _run_concentration_step(points, models, std_floors, support)
        )
        if models.filter(
            F.col("log_det") < F.col("earlier_log_det") - _CONVERGENCE_TOLERANCE
        ).isEmpty():
            break

    rank = F.row_number().over(
        Window.partitionBy("group").orderBy(F.round("log_det", 9), "start")
    )
    best_models = materialise(models.withColumn("rank", rank).filter("rank = 1"))
    scored = with_mahalanobis_distance(points.join(best_models, "group"), n_features)
    inliers = scored.filter(
        F.col("distance") <= chi_square_quantile(_REWEIGHTING_QUANTILE, n_features)
    )
    moments = inliers.groupBy("group", "n").agg(
        *(F.sum(term).alias(name) for name, term in _moment_terms(n_features).items())
    )
    return _fit_from_moments(moments, std_floors, _REWEIGHTING_QUANTILE).select(
        "group", "n", "centre", "factor"
    )


def with_mahalanobis_distance(df: DataFrame, n_features: int) -> DataFrame:
    """Add ``distance``, the squared Mahalanobis distance of ``x`` from the model in the same row."""
    for i in range(n_features):
        solved_terms = "".join(
            f" - factor[{_packed_index(i, j)}] * z{j}" for j in range(i)
        )
        df = df.withColumn(
            f"z{i}",
            F.expr(
                f"(x[{i}] - centre[{i}]{solved_terms}) / factor[{_packed_index(i, i)}]"
            ),
        )
    z_cols = [f"z{i}" for i in range(n_features)]
    return with_column_evaluated_once(
        df, "distance", F.expr(" + ".join(f"{z} * {z}" for z in z_cols))
    ).drop(*z_cols)


def _build_initial_models(points: DataFrame, std_floors: Sequence[float]) -> DataFrame:
    """Build two diagonal models per group: median with scaled IQR, and mean with standard deviation.

    Both are estimated from per-feature histograms. Bin width grows with distance from 0 to bound the number of bins.
    """
    std_floor = F.lit(list(std_floors))[F.col("axis")]
    value = F.col("value")
    count = F.col("count")
    min_width = std_floor / _BINS_PER_FLOOR
    bin_width = F.greatest(
        min_width,
        F.pow(2, F.floor(F.log2(F.abs(value) + min_width))) / _BINS_PER_DOUBLING,
    )
    coordinates = points.select("group", F.posexplode("x").alias("axis", "value"))
    bins = coordinates.groupBy(
        "group", "axis", (F.rint(value / bin_width) * bin_width).alias("value")
    ).count()
    axis_window = Window.partitionBy("group", "axis")
    bins = bins.withColumn(
        "share",
        F.sum(count).over(axis_window.orderBy(value)) / F.sum(count).over(axis_window),
    )

    q1, median, q3 = (
        F.min(F.when(F.col("share") >= quantile, value))
        for quantile in (0.25, 0.5, 0.75)
    )
    stddev = F.sqrt(weighted_sum_of_squares(value, count) / F.sum(count))
    estimates = (
        F.struct(
            "axis", centre.alias("centre"), F.hypot(spread, std_floor).alias("spread")
        )
        for centre, spread in (
            (median, (q3 - q1) / 1.349),
            (weighted_mean(value, count), stddev),
        )
    )
    axis_stats = bins.groupBy("group", "axis").agg(
        F.sum(count).alias("n"), F.array(*estimates).alias("estimates")
    )
    axis_stats = axis_stats.select(
        "group", "n", F.posexplode("estimates").alias("start", "estimate")
    )
    models = axis_stats.groupBy("group", "n", "start").agg(
        F.sort_array(F.collect_list("estimate")).alias("axes")
    )
    factor = F.array(
        *(
            F.col("axes")[i]["spread"] if i == j else F.lit(0.0)
            for i, j in _lower_triangle_indices(len(std_floors))
        )
    )
    return models.select(
        "group",
        "n",
        "start",
        "axes.centre",
        factor.alias("factor"),
        F.lit(math.inf).alias("log_det"),
    )


def _run_concentration_step(
    points: DataFrame, models: DataFrame, std_floors: Sequence[float], support: float
) -> DataFrame:
    """Refit each model to the nearest ``support`` fraction of its group.

    To avoid sorting each group, rows are pre-aggregated into narrow distance bins (``shell``) before the shuffle.
    Bins are selected in order of increasing distance, and the last one gets a fractional weight.
    """
    terms = _moment_terms(len(std_floors))
    model_cols = ["group", "start", "n", "earlier_log_det"]
    distance_bin = F.floor(
        F.log2(F.greatest("distance", F.lit(0.25))) * _SHELLS_PER_DOUBLING
    )
    scored = with_mahalanobis_distance(
        points.join(models.withColumn("earlier_log_det", F.col("log_det")), "group"),
        len(std_floors),
    )
    bins = scored.groupBy(*model_cols, distance_bin.alias("shell")).agg(
        *(F.sum(t).alias(name) for name, t in terms.items())
    )

    preceding_bins = (
        Window.partitionBy("group", "start")
        .orderBy("shell")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    remaining_weight = F.ceil(F.col("n") * support) - F.zeroifnull(
        F.sum("weight").over(preceding_bins)
    )
    selected_bins = bins.withColumn(
        "share", F.least(remaining_weight / F.col("weight"), F.lit(1.0))
    ).filter("share > 0")
    moments = selected_bins.groupBy(*model_cols).agg(
        *(F.expr(f"sum(share * {name})").alias(name) for name in terms)
    )
    return _fit_from_moments(moments, std_floors, support).select(
        *model_cols, "centre", "factor", "log_det"
    )


def _fit_from_moments(
    moments: DataFrame, std_floors: Sequence[float], support: float
) -> DataFrame:
    """Add ``centre``, ``factor`` and ``log_det``, computed from the sums of :func:`_moment_terms`.

    The consistency correction assumes that the sums cover the central ``support`` fraction of a normal distribution.
    """
    n_features = len(std_floors)
    consistency_factor = support / _chi_square_cdf(
        chi_square_quantile(support, n_features), n_features + 2
    )

    def residual_sql(i: int, j: int) -> str:
        covariance = f"{consistency_factor:e}D * (product_{i}_{j} - sum_{i} * sum_{j} / weight) / weight"
        return covariance + "".join(f" - l_{i}_{k} * l_{j}_{k}" for k in range(j))

    for j, std_floor in enumerate(std_floors):
        pivot = f"sqrt({residual_sql(j, j)} + {std_floor**2:e}D)"
        below_diagonal = {
            f"l_{i}_{j}": F.expr(f"({residual_sql(i, j)}) / {pivot}")
            for i in range(j + 1, n_features)
        }
        moments = moments.withColumns({f"l_{j}_{j}": F.expr(pivot), **below_diagonal})
    return moments.withColumns(
        {
            "centre": F.array(
                *(F.expr(f"sum_{i} / weight") for i in range(n_features))
            ),
            "factor": F.array(
                *(f"l_{i}_{j}" for i, j in _lower_triangle_indices(n_features))
            ),
            "log_det": F.expr(
                " + ".join(f"2 * ln(l_{i}_{i})" for i in range(n_features))
            ),
        }
    )


def _moment_terms(n_features: int) -> dict[str, Column]:
    """Return the per-row expressions whose sums are used to compute the mean and covariance."""
    first_order = {f"sum_{i}": F.expr(f"x[{i}]") for i in range(n_features)}
    return {
        "weight": F.lit(1.0),
        **first_order,
        **{
            f"product_{i}_{j}": F.expr(f"x[{i}] * x[{j}]")
            for i, j in _lower_triangle_indices(n_features)
        },
    }


def _lower_triangle_indices(size: int) -> list[tuple[int, int]]:
    return [(i, j) for i in range(size) for j in range(i + 1)]


def _packed_index(i: int, j: int) -> int:
    return i * (i + 1) // 2 + j


def _chi_square_cdf(value: float, dof: int) -> float:
    x, shape = value / 2, dof / 2
    return sum(
        math.exp((shape + k) * math.log(x) - x - math.lgamma(shape + k + 1))
        for k in range(400)
    )
