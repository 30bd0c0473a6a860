"""Apply the random forest: score requests, forecast the next hour and evaluate predictions against the feeds."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockpulse.columns import CITY_HOUR_KEY, MEAN_UTILISATION, WEATHER_COLUMNS
from dockpulse.functions.times import hour_start
from dockpulse.ml.features import TRAIN, VALIDATION, Examples
from dockpulse.ml.forest import UtilisationModel
from dockpulse.operators.history import fill_values, with_next_hour_label
from dockpulse.operators.metrics import regression_metrics
from dockpulse.operators.requests import parse_requests
from dockpulse.operators.reuse import materialise

_TRAIN_FRACTION = Fraction(4, 5)


def score_requests(model: UtilisationModel, requests: DataFrame) -> DataFrame:
    """Parse a batch or stream of requests and add ``prediction``, which is null when ``bad_field`` is set."""
    parsed = parse_requests(requests)
    # Score invalid requests with a placeholder timestamp so that a streaming query needs only one branch.
    scoring_time = F.coalesce("timestamp", "requested_at")
    inputs = parsed.withColumns(
        {"asked_for": F.col("timestamp"), "timestamp": scoring_time}
    )
    return (
        model.for_typed_times()
        .predict(inputs)
        .withColumn("timestamp", F.col("asked_for"))
        .select(
            *parsed.columns,
            F.when(F.col("bad_field").isNull(), F.col("prediction")).alias("prediction")
        )
    )


def forecast_from_weather(
    model: UtilisationModel, observations: DataFrame
) -> DataFrame:
    """Forecast the next hour for each observation with a non-null city, assuming the weather stays the same."""
    with_city = observations.filter(F.col("city_name").isNotNull())
    next_hour = with_city.withColumn(
        "timestamp", hour_start("weather_timestamp", hours_later=1)
    )
    return model.predict(next_hour).select("message_id", *CITY_HOUR_KEY, "prediction")


def compute_summary_errors(model: UtilisationModel, summary: DataFrame) -> DataFrame:
    """Compute the prediction ``error`` for each hourly summary row with a non-null mean rate."""
    actuals = summary.withColumnRenamed(MEAN_UTILISATION, "actual").filter(
        F.col("actual").isNotNull()
    )
    error = F.col("prediction") - F.col("actual")
    return model.predict(actuals).select(
        *CITY_HOUR_KEY, "actual", "prediction", error.alias("error")
    )


def holdout_start_time(df: DataFrame) -> Column:
    """Return the first ``timestamp`` after the earliest 80% of distinct values as a literal, or null for empty input."""
    timestamps = df.select(F.unix_micros("timestamp").alias("micros")).distinct()
    cutoff = (
        timestamps.orderBy("micros")
        .offset(int(timestamps.count() * _TRAIN_FRACTION))
        .first()
    )
    return F.timestamp_micros(F.lit(cutoff.micros if cutoff else None).cast("long"))


def build_next_hour_examples(history: DataFrame) -> Examples:
    """Build chronologically split examples that pair each hour's weather with the next hour's utilisation.

    The earliest 80% of distinct hours are used for training and for computing fill values, which prevents
    data leakage from later hours. ``present`` is the utilisation in the example's own hour.
    """
    df = materialise(
        with_next_hour_label(history)
        .filter(F.col("next_label").isNotNull())
        .select(
            "row_id",
            *CITY_HOUR_KEY,
            *WEATHER_COLUMNS,
            F.col("label").alias("present"),
            F.col("next_label").alias("label")
        )
    )
    is_training = F.col("timestamp") < holdout_start_time(df)
    fills = fill_values(
        df.filter(is_training), fallback=dict.fromkeys(WEATHER_COLUMNS, 0.0)
    )
    return Examples(
        df.withColumn("split", F.when(is_training, TRAIN).otherwise(VALIDATION)), fills
    )


def compare_forecasts(model: UtilisationModel, examples: DataFrame) -> DataFrame:
    """Compute RMSE, MAE and R2 for three forecasting methods on the same next-hour ``examples``.

    ``same_as_now`` is the persistence baseline. ``forest`` is the raw prediction, which ignores the city's
    utilisation level. ``now_plus_change`` adds the predicted hour-over-hour change to the current level.
    """
    next_hour = model.predict(
        examples.filter(F.col("present").isNotNull())
    ).withColumnRenamed("prediction", "forest")
    predictions = model.predict(
        next_hour.withColumn("timestamp", hour_start("timestamp", hours_later=-1))
    )
    current = F.col("present")
    change = F.col("forest") - F.col("prediction")
    forecasts = predictions.select(
        "label",
        current.alias("same_as_now"),
        "forest",
        (current + change).alias("now_plus_change"),
    )
    scored = forecasts.unpivot("label", None, "method", "prediction")
    return regression_metrics(scored, ["method"]).select(
        "method", "row_count", "rmse", "mae", "r2"
    )
