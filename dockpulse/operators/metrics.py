"""Per-row, grouped and cumulative error metrics comparing ``prediction`` with ``label``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockpulse.functions.statistics import total_sum_of_squares
from dockpulse.functions.times import hour_of_day
from dockpulse.operators.history import labelled, with_shifted_label
from dockpulse.operators.joins import lookup_join
from dockpulse.operators.sequences import with_running_aggregates

RUNNING_METRICS = ["cumulative_rmse", "cumulative_mae", "cumulative_r2"]


def prediction_errors(predictions: DataFrame) -> DataFrame:
    """Add ``absolute_error`` and ``squared_error``."""
    error = F.col("prediction") - F.col("label")
    return predictions.withColumns(
        {"absolute_error": F.abs(error), "squared_error": error * error}
    )


def regression_metrics(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute RMSE, MAE, R2, row count, mean label and total sum of squares per group.

    R2 is null when all labels in the group are equal.
    """
    total_ss = total_sum_of_squares("label")
    return (
        prediction_errors(predictions)
        .groupBy(*by)
        .agg(
            F.count("*").alias("row_count"),
            F.avg("label").alias("mean_label"),
            F.sqrt(F.avg("squared_error")).alias("rmse"),
            F.avg("absolute_error").alias("mae"),
            total_ss.alias("total_sum_of_squares"),
            (1 - F.try_divide(F.sum("squared_error"), total_ss)).alias("r2"),
        )
    )


def running_metrics(
    predictions: DataFrame, order: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Add each row's ``position`` in its group and the cumulative RMSE, MAE and R2 up to that row.

    ``order`` must be unique within a group. The cumulative R2 divides by the whole group's total sum of
    squares, so it never increases and only its final value is a true R2.
    """
    # A struct join key is null-safe and also handles the single global group when ``by`` is empty.
    group_key = F.struct(F.lit(True), *by).alias("series")
    totals = predictions.groupBy(group_key).agg(
        total_sum_of_squares("label").alias("total")
    )
    sums = {
        "position": F.lit(1),
        "absolute_sum": F.col("absolute_error"),
        "squared_sum": F.col("squared_error"),
    }
    running_sums = with_running_aggregates(
        prediction_errors(predictions), by, order, sums=sums
    ).select("*", group_key)
    return (
        lookup_join(running_sums, totals, ["series"])
        .withColumns(
            {
                "cumulative_rmse": F.sqrt(F.col("squared_sum") / F.col("position")),
                "cumulative_mae": F.col("absolute_sum") / F.col("position"),
                "cumulative_r2": 1 - F.try_divide("squared_sum", "total"),
            }
        )
        .drop("series", "total", "absolute_sum", "squared_sum")
    )


def persistence_forecast(history: DataFrame) -> DataFrame:
    """Predict each labelled row using its city's mean label from the previous hour, dropping rows without one."""
    return with_shifted_label(labelled(history), "prediction", -1).filter(
        F.col("prediction").isNotNull()
    )


def hour_of_day_forecast(history: DataFrame) -> DataFrame:
    """Predict each labelled row using the mean label for its UTC hour of day across all cities.

    There are at most 24 means, so they are always safe to broadcast.
    """
    df = labelled(history).withColumn("hour_of_day", hour_of_day("timestamp"))
    hourly_means = df.groupBy("hour_of_day").agg(F.avg("label").alias("prediction"))
    return df.join(F.broadcast(hourly_means), "hour_of_day")
