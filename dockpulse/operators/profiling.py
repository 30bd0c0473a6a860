"""Data for distribution and correlation charts, computed without collecting the values to the driver."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockpulse.columns import MEAN_UTILISATION
from dockpulse.functions.statistics import pearson
from dockpulse.operators.reuse import materialise
from dockpulse.operators.sequences import with_running_aggregates
from dockpulse.session import create_local_dataframe

PROFILED_COLUMNS = ["temperature", "wind_speed", "precipitation", MEAN_UTILISATION]

_MIN_DENSITY = 1e-12
_QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
_QUARTILE_ACCURACY = _QUARTILE_POINTS = 20_000
_BRACKET_ACCURACY = 1000
# Per-partition quantile sketches are merged in this many tasks, each of which emits only a summary.
_SKETCH_BUCKETS = 64

_Brackets = dict[str, list[float]]


@dataclass(frozen=True)
class _VariableStats:
    """Count, minimum, maximum and standard deviation of one variable's non-null values."""

    count: int
    low: float
    high: float
    deviation: float | None

    @property
    def span(self) -> float:
        return self.high - self.low


def _compute_stats(
    df: DataFrame, variables: Sequence[str]
) -> dict[str, _VariableStats]:
    """Compute per-variable statistics in a single aggregation, omitting variables with no non-null values."""
    row = df.agg(
        *(
            F.struct(F.count(c), F.min(c), F.max(c), F.stddev_samp(c)).alias(c)
            for c in variables
        )
    ).first()
    return {name: _VariableStats(*row[name]) for name in variables if row[name][0]}


def _unpivot_values(df: DataFrame, variables: Sequence[str]) -> DataFrame:
    """Unpivot the variables into ``variable`` and ``value`` columns, dropping nulls."""
    return df.unpivot([], list(variables), "variable", "value").dropna()


def _value_counts(df: DataFrame, variables: Sequence[str]) -> DataFrame:
    """Count rows per ``variable`` and ``value``. This avoids skew from frequent values such as a fill value."""
    return _unpivot_values(df, variables).groupBy("variable", "value").count()


def _lookup_by_variable(constants: dict[str, float]) -> Column:
    """Look up each row's ``variable`` in a literal map of ``constants``."""
    return F.create_map(
        *(F.lit(part) for entry in constants.items() for part in entry)
    )[F.col("variable")]


def _sketch_bucket() -> Column:
    return (F.spark_partition_id() % _SKETCH_BUCKETS).alias("lane")


def _compute_stats_and_brackets(
    df: DataFrame, variables: Sequence[str]
) -> tuple[dict[str, _VariableStats], _Brackets]:
    """Compute each variable's statistics and the bounds that bracket its first and third quartiles, in one pass.

    The bounds hold because a sketch's rank error is bounded and a global quantile lies between the minimum and maximum
    of the per-bucket quantiles. If the error margin is less than one rank, the brackets cover the full range.
    """
    probabilities = [
        quartile + sign * 2 / _BRACKET_ACCURACY
        for quartile in (0.25, 0.75)
        for sign in (-1, 1)
    ]
    buckets = (
        _unpivot_values(df, variables)
        .select("*", _sketch_bucket())
        .groupBy("variable", "lane")
    )
    buckets = buckets.agg(
        F.count("*").alias("count"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        F.percentile_approx("value", probabilities, _BRACKET_ACCURACY).alias("edges"),
    )
    outer_bounds = F.array(
        *(
            agg_func(F.col("edges")[index])
            for index, agg_func in enumerate((F.min, F.max) * 2)
        )
    )
    merged = buckets.groupBy("variable").agg(
        F.sum("count"), F.min("low"), F.max("high"), outer_bounds
    )
    variable_stats, brackets = {}, {}
    for name, count, low, high, bounds in merged.collect():
        variable_stats[name] = _VariableStats(count, low, high, None)
        brackets[name] = bounds if count >= 2 * _BRACKET_ACCURACY else [low, high] * 2
    return variable_stats, brackets


def _compute_exact_iqrs(
    counts: DataFrame, sample_sizes: dict[str, int], brackets: _Brackets
) -> dict[str, float]:
    """Compute exact interquartile ranges from :func:`_value_counts`, using linear interpolation.

    Spark's exact ``percentile`` gathers all distinct values in one task. Instead, values outside the ``brackets`` are
    clamped to an adjacent bound, which preserves ranks inside them, and a distributed running count ranks the rest.
    """

    def clamp_to_brackets(value: Column) -> Column:
        bound_cols = (
            _lookup_by_variable(
                {name: bounds[index] for name, bounds in brackets.items()}
            )
            for index in range(4)
        )
        q1_low, q1_high, q3_low, q3_high = bound_cols
        return (
            F.when(value < q1_low, q1_low)
            .when(value > q3_high, q3_high)
            .when((value > q1_high) & (value < q3_low), q1_high)
            .otherwise(value)
        )

    clamped = counts.groupBy(
        "variable", clamp_to_brackets(F.col("value")).alias("value")
    ).agg(F.sum("count").alias("count"))
    ranked = with_running_aggregates(
        clamped, ["variable"], ["value"], sums={"through": F.col("count")}
    )

    def quantile(probability: float) -> Column:
        rank = (_lookup_by_variable(sample_sizes) - 1) * probability
        lower, upper = (
            F.min(F.when(F.col("through") > round_func(rank), F.col("value")))
            for round_func in (F.floor, F.ceil)
        )
        return lower + (upper - lower) * (rank - F.floor(rank))

    return dict(
        ranked.groupBy("variable").agg(quantile(0.75) - quantile(0.25)).collect()
    )


def _choose_bin_count(stats: _VariableStats, iqr: float) -> int:
    """Return the larger of the Sturges and Freedman-Diaconis bin counts. The latter requires a positive IQR."""
    width = stats.span / (math.log2(stats.count) + 1)
    if iqr > 0:
        width = min(width, 2 * iqr / stats.count ** (1 / 3))
    return math.ceil(stats.span / width)


def histogram(
    df: DataFrame, variables: Sequence[str] = PROFILED_COLUMNS, bins: int | None = None
) -> DataFrame:
    """Count values in equal-width bins from each variable's minimum to its maximum, including empty bins.

    If ``bins`` is omitted, the bin count is chosen from the data. A constant variable has one bin.
    """
    spark = df.sparkSession
    variable_stats, brackets = _compute_stats_and_brackets(df, variables)
    if not variable_stats:
        return create_local_dataframe(
            spark,
            [],
            "variable string, bin int, bin_start double, bin_end double, frequency bigint",
        )

    if bins:
        counts, iqrs = (
            _unpivot_values(df, list(variable_stats)).withColumn("count", F.lit(1)),
            {},
        )
    else:
        counts = materialise(_value_counts(df, list(variable_stats)))
        iqrs = _compute_exact_iqrs(
            counts,
            {name: stats.count for name, stats in variable_stats.items()},
            brackets,
        )
    bins_by_variable = {
        name: (bins or _choose_bin_count(stats, iqrs[name])) if stats.span else 1
        for name, stats in variable_stats.items()
    }

    num_bins = _lookup_by_variable(bins_by_variable)
    low = _lookup_by_variable(
        {name: stats.low for name, stats in variable_stats.items()}
    )
    span = _lookup_by_variable(
        {name: stats.span for name, stats in variable_stats.items()}
    )
    bin_index = F.least(
        F.floor(F.try_divide(num_bins * (F.col("value") - low), span)), num_bins - 1
    )
    binned = counts.select("variable", bin_index.alias("bin"), "count")
    zero_count_bins = (
        spark.range(n).select(
            F.lit(name).alias("variable"),
            F.col("id").alias("bin"),
            F.lit(0).alias("count"),
        )
        for name, n in bins_by_variable.items()
    )
    return (
        reduce(DataFrame.unionByName, zero_count_bins, binned)
        .groupBy("variable", "bin")
        .agg(F.sum("count").alias("frequency"))
        .select(
            "variable",
            F.col("bin").cast("int").alias("bin"),
            (low + F.col("bin") * span / num_bins).alias("bin_start"),
            (low + (F.col("bin") + 1) * span / num_bins).alias("bin_end"),
            "frequency",
        )
    )


def _kernel_cutoff(bandwidth: float) -> float:
    """Return the distance beyond which all values combined contribute less than a rounding error to any density."""
    tolerance = math.ulp(_MIN_DENSITY) * min(bandwidth, 1.0)
    return bandwidth * math.sqrt(-2 * math.log(tolerance))


def _kde_parameters(variable_stats: dict[str, _VariableStats]) -> dict[str, Column]:
    """Build the per-variable ``low``, ``span``, ``size``, ``bandwidth`` and ``reach`` (kernel cutoff) columns."""
    bandwidths = {
        name: stats.deviation * stats.count**-0.2
        for name, stats in variable_stats.items()
    }
    return {
        "low": _lookup_by_variable(
            {name: stats.low for name, stats in variable_stats.items()}
        ),
        "span": _lookup_by_variable(
            {name: stats.span for name, stats in variable_stats.items()}
        ),
        "size": _lookup_by_variable(
            {name: stats.count for name, stats in variable_stats.items()}
        ),
        "bandwidth": _lookup_by_variable(bandwidths),
        "reach": _lookup_by_variable(
            {name: _kernel_cutoff(bandwidth) for name, bandwidth in bandwidths.items()}
        ),
    }


def kernel_density(
    df: DataFrame, variables: Sequence[str] = PROFILED_COLUMNS, points: int = 200
) -> DataFrame:
    """Evaluate a Gaussian KDE with Scott's bandwidth at evenly spaced ``points`` from minimum to maximum.

    Each distinct value contributes only to grid points within the kernel cutoff, and weights are partially aggregated
    before the shuffle. Densities below 1e-12 are returned as 0, and constant variables are omitted.
    """
    spark = df.sparkSession
    variable_stats = {
        name: stats
        for name, stats in _compute_stats(df, variables).items()
        if stats.span
    }
    if not variable_stats:
        return create_local_dataframe(
            spark, [], "variable string, point int, x double, density double"
        )

    kde_params = _kde_parameters(variable_stats)
    low, span, sample_size, bandwidth, cutoff = map(F.col, kde_params)
    value, last_index = F.col("value"), points - 1
    x = low + F.col("point") * span / last_index

    nearby_points = F.sequence(
        F.greatest(F.floor((value - cutoff - low) / span * last_index), F.lit(0)),
        F.least(F.ceil((value + cutoff - low) / span * last_index), F.lit(last_index)),
    )
    distance = (x - value) / bandwidth
    weights = (
        _value_counts(df, list(variable_stats))
        .withColumns(kde_params)
        .withColumn("point", F.explode(nearby_points))
        .select(
            "variable",
            "point",
            (F.col("count") * F.exp(-distance * distance / 2)).alias("weight"),
        )
    )
    zero_weight_grid = spark.range(points).select(
        F.explode(F.lit(list(variable_stats))).alias("variable"),
        F.col("id").alias("point"),
        F.lit(0.0).alias("weight"),
    )
    density = F.col("weight") / (sample_size * bandwidth * math.sqrt(2 * math.pi))
    return (
        weights.unionByName(zero_weight_grid)
        .groupBy("variable", "point")
        .agg(F.sum("weight").alias("weight"))
        .withColumns(kde_params)
        .select(
            "variable",
            F.col("point").cast("int").alias("point"),
            x.alias("x"),
            F.when(density >= _MIN_DENSITY, density).otherwise(0.0).alias("density"),
        )
    )


def correlation_matrix(
    df: DataFrame, variables: Sequence[str] = PROFILED_COLUMNS
) -> DataFrame:
    """Compute the Pearson correlation of every ordered pair of variables in one pass, excluding nulls pairwise."""

    def pair_stats(a: str, b: str) -> Column:
        both_present = F.col(a).isNotNull() & F.col(b).isNotNull()
        correlation = pearson(
            F.when(both_present, F.col(a)), F.when(both_present, F.col(b))
        )
        return F.struct(
            F.lit(a).alias("a"),
            F.lit(b).alias("b"),
            F.count_if(both_present).alias("pairs"),
            (F.signum(correlation) if a == b else correlation).alias("correlation"),
        )

    def ordered_pair(first: str, second: str) -> Column:
        return F.struct(
            F.col(first).alias("variable_a"), F.col(second).alias("variable_b")
        )

    upper_triangle = F.array(
        *(pair_stats(a, b) for a, b in combinations_with_replacement(variables, 2))
    )
    symmetric_pairs = F.array_distinct(
        F.array(ordered_pair("a", "b"), ordered_pair("b", "a"))
    )
    cells = df.agg(upper_triangle.alias("cells")).select(F.inline("cells"))
    return cells.select(F.inline(symmetric_pairs), "pairs", "correlation")


def approx_quartiles(df: DataFrame, variables: Sequence[str]) -> DataFrame:
    """Compute each variable's exact count, minimum and maximum, and quartiles with a rank error of at most 0.01%.

    Each bucket of partitions is sketched into evenly spaced quantiles, which are then merged, weighted by its count.
    """
    # Add one null per variable so that it appears in the result even when the input is empty.
    placeholders = df.sparkSession.range(1).select(
        F.explode(F.lit(list(variables))).alias("variable")
    )
    values = df.unpivot([], list(variables), "variable", "value").unionByName(
        placeholders, allowMissingColumns=True
    )
    # Sending one string to Spark is much faster than sending thousands of literals.
    probabilities_csv = ",".join(
        str(point / _QUARTILE_POINTS) for point in range(1, _QUARTILE_POINTS + 1)
    )
    probabilities = F.split(F.lit(probabilities_csv), ",").cast("array<double>")
    buckets = values.select("*", _sketch_bucket()).groupBy("variable", "lane")
    buckets = buckets.agg(
        F.count("value").alias("count"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        F.percentile_approx("value", probabilities, _QUARTILE_ACCURACY).alias("points"),
    )
    variable_window = Window.partitionBy("variable")
    cdf = F.try_divide(
        F.sum("count").over(variable_window.orderBy("point")),
        F.sum("count").over(variable_window),
    )
    return (
        buckets.select(
            "variable", "count", "low", "high", F.explode_outer("points").alias("point")
        )
        .withColumn("share", cdf)
        .groupBy("variable")
        .agg(
            F.expr(f"sum(count) div {_QUARTILE_POINTS}").alias("present_values"),
            F.min("low").alias("minimum"),
            *(
                F.min(F.when(F.col("share") >= q, F.col("point"))).alias(name)
                for name, q in _QUARTILES.items()
            ),
            F.max("high").alias("maximum"),
        )
    )
