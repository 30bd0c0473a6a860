"""Analyse utilisation by calendar and weather features. Each operator takes a typed history."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockpulse.columns import CALENDAR_COLUMNS, WEATHER_COLUMNS
from dockpulse.functions.statistics import pearson, sample_stddev
from dockpulse.functions.times import hour_of_day, hour_start, utc_date
from dockpulse.operators.history import (
    with_calendar_features,
    has_city_and_timestamp,
    labelled,
)

# Bin widths in kelvin, m/s, mm and percent.
BAND_WIDTHS = {"temperature": 5, "wind_speed": 2, "precipitation": 1, "cloudiness": 25}

MIN_CORRELATION_PAIRS = 3
_TREND_DAYS = 7


def utilisation_profile(
    history: DataFrame, dimensions: list[str] = CALENDAR_COLUMNS
) -> DataFrame:
    """Compute each city's mean utilisation for every value of the given calendar ``dimensions``."""
    return (
        with_calendar_features(labelled(history))
        .unpivot(["city_name", "label"], dimensions, "dimension", "slot")
        .groupBy("city_name", "dimension", "slot")
        .agg(F.count("*").alias("row_count"), F.avg("label").alias("mean_utilisation"))
    )


def daily_trend(history: DataFrame) -> DataFrame:
    """Compute the utilisation mean, min, max, peak hour and seven-calendar-day rolling mean per city and UTC day.

    Duplicate hours are averaged and count once. The rolling window has one row per day, regardless of city size.
    """
    rolling_window = (
        Window.partitionBy("city_name")
        .orderBy(F.unix_date("day"))
        .rangeBetween(1 - _TREND_DAYS, 0)
    )
    hour = hour_of_day("hour")
    return (
        labelled(history)
        .filter(has_city_and_timestamp())
        .groupBy("city_name", hour_start("timestamp").alias("hour"))
        .agg(F.avg("label").alias("level"))
        .groupBy("city_name", utc_date("hour").alias("day"))
        .agg(
            F.count("*").alias("hours"),
            F.avg("level").alias("mean_utilisation"),
            F.min("level").alias("lowest"),
            F.max("level").alias("highest"),
            F.max_by(hour, F.struct("level", -hour)).alias("peak_hour"),
        )
        .withColumn("seven_day_mean", F.avg("mean_utilisation").over(rolling_window))
    )


def _bin_weather(df: DataFrame, id_col: str) -> DataFrame:
    """Bin the weather columns and unpivot them to ``variable`` and ``band_start``, keeping ``id_col``."""
    bin_exprs = {
        name: F.floor(F.col(name) / width).cast("double") * width
        for name, width in BAND_WIDTHS.items()
    }
    return df.withColumns(bin_exprs).unpivot(
        id_col, list(bin_exprs), "variable", "band_start"
    )


def utilisation_by_weather(history: DataFrame) -> DataFrame:
    """Aggregate utilisation by weather variable and bin. Missing values form a bin with a null ``band_start``."""
    return (
        _bin_weather(labelled(history), "label")
        .groupBy("variable", "band_start")
        .agg(
            F.count("*").alias("row_count"),
            F.avg("label").alias("mean_utilisation"),
            sample_stddev("label").alias("std_dev_utilisation"),
        )
    )


def weather_drift(history: DataFrame, observations: DataFrame) -> DataFrame:
    """Measure each weather variable's drift between the training history and live observations.

    ``shift`` is the total variation distance between the binned distributions: 0 if identical, 1 if disjoint.
    ``unseen_share`` is the fraction of observations in bins with no training data, where a random forest
    cannot extrapolate. Missing values have their own bin, so a dropped field also shows up as drift.
    """
    training = labelled(history).select(*WEATHER_COLUMNS, F.lit(False).alias("is_live"))
    live = observations.filter(F.col("city_name").isNotNull()).select(
        *WEATHER_COLUMNS, F.lit(True).alias("is_live")
    )

    def normalise(count_col: str) -> Column:
        return F.try_divide(
            count_col, F.sum(count_col).over(Window.partitionBy("variable"))
        )

    return (
        _bin_weather(training.unionByName(live), "is_live")
        .groupBy("variable", "band_start")
        .agg(
            F.count_if(~F.col("is_live")).alias("learnt"),
            F.count_if("is_live").alias("live"),
        )
        .withColumns(
            {"learnt_share": normalise("learnt"), "live_share": normalise("live")}
        )
        .groupBy("variable")
        .agg(
            F.sum("learnt").alias("history_rows"),
            F.sum("live").alias("observations"),
            (F.sum(F.abs(F.col("live_share") - F.col("learnt_share"))) / 2).alias(
                "shift"
            ),
            F.sum(F.col("live_share") * (F.col("learnt") == 0).cast("int")).alias(
                "unseen_share"
            ),
        )
    )


def unpivot_weather(history: DataFrame) -> DataFrame:
    """Unpivot weather to ``variable`` and ``value``, dropping rows with a null city, timestamp, label or value."""
    return (
        labelled(history)
        .filter(has_city_and_timestamp())
        .unpivot(
            ["city_name", "timestamp", "label"], WEATHER_COLUMNS, "variable", "value"
        )
        .filter(F.col("value").isNotNull())
    )


def city_weather_correlation(history: DataFrame) -> DataFrame:
    """Compute the Pearson correlation with utilisation and the least-squares fit per city and weather variable."""
    value, label = F.col("value"), F.col("label")
    correlation = pearson(value, label, MIN_CORRELATION_PAIRS)
    slope = F.when(
        correlation.isNotNull(),
        F.try_divide(F.covar_pop(value, label), F.var_pop(value)),
    )
    return (
        unpivot_weather(history)
        .groupBy("city_name", "variable")
        .agg(
            F.count("*").alias("pairs"),
            correlation.alias("correlation"),
            slope.alias("slope"),
            (F.avg(label) - slope * F.avg(value)).alias("intercept"),
        )
    )
