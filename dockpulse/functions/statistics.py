"""Aggregate expressions that handle constant columns without rounding errors or exceptions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def has_multiple_values(value: Column | str) -> Column:
    """Check whether the group has at least two distinct values. Rounding errors make variance unreliable for this."""
    return F.max(value) > F.min(value)


def sample_stddev(value: Column | str) -> Column:
    """Compute the sample standard deviation: null for fewer than two values, exactly 0 for constant values."""
    return F.when(has_multiple_values(value), F.stddev_samp(value)).when(
        F.count(value) > 1, 0.0
    )


def total_sum_of_squares(value: Column | str) -> Column:
    """Compute the sum of squared deviations from the mean. Returns exactly 0 for constant values."""
    return F.when(
        has_multiple_values(value), F.var_pop(value) * F.count(value)
    ).otherwise(0.0)


def weighted_mean(value: Column, weight: Column) -> Column:
    """Compute the frequency-weighted mean of the non-null values. The result is exact for constant values."""
    mean = F.try_divide(F.sum(weight * value), F.sum(F.when(value.isNotNull(), weight)))
    return F.when(has_multiple_values(value), mean).otherwise(F.max(value))


def weighted_sum_of_squares(value: Column, weight: Column) -> Column:
    """Compute the frequency-weighted :func:`total_sum_of_squares`.

    Spark has no weighted variance, and raw sums of squares suffer catastrophic cancellation for large, similar values.
    Covariances are centred during aggregation, so they are used to derive the moments about the unweighted mean.
    """
    first_moment = F.count(value) * F.covar_pop(weight, value)
    second_moment = (
        F.count(value) * F.covar_pop(weight * value, value)
        - F.avg(value) * first_moment
    )
    centred_sum = second_moment - F.try_divide(
        first_moment * first_moment, F.sum(F.when(value.isNotNull(), weight))
    )
    return F.when(
        has_multiple_values(value), F.greatest(centred_sum, F.lit(0.0))
    ).otherwise(0.0)


def pearson(x: Column, y: Column, min_pairs: int = 2) -> Column:
    """Compute the Pearson correlation of two columns, which must have their nulls in the same rows.

    Returns null for too few pairs or a constant column, where Spark's ``corr`` would raise under ANSI mode.
    """
    correlation = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    is_defined = (
        (F.count(x) >= min_pairs) & has_multiple_values(x) & has_multiple_values(y)
    )
    return F.when(
        is_defined,
        F.when(F.abs(correlation) > 1, F.signum(correlation)).otherwise(correlation),
    )
