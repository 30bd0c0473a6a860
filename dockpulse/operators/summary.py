"""The hourly summary: each city's utilisation joined with the weather for the same hour."""

from typing import Literal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockpulse.columns import (
    CITY_HOUR_KEY,
    HISTORY_COLUMNS,
    STATION_KEY,
    WEATHER_COLUMNS,
)
from dockpulse.functions.statistics import pearson
from dockpulse.functions.times import hour_start
from dockpulse.operators.joins import skew_join
from dockpulse.operators.sequences import latest
from dockpulse.operators.utilisation import (
    ONE_HOUR,
    SnapshotMode,
    hourly_utilisation,
    station_hourly_utilisation,
)

WeatherMatch = Literal["all", "latest", "carried"]

_MIN_HOURS = 3
_MIN_DEVIATION = 1e-9


def hourly_summary(
    readings: DataFrame,
    listings: DataFrame,
    observations: DataFrame,
    snapshot_mode: SnapshotMode = "latest",
    match: WeatherMatch = "all",
    duration: str = ONE_HOUR,
) -> DataFrame:
    """Build history rows with the dock utilisation and weather for each city and hour."""
    return join_weather(
        hourly_utilisation(readings, listings, snapshot_mode, duration),
        observations,
        match,
        duration,
    )


def join_weather(
    hourly_stats: DataFrame,
    observations: DataFrame,
    match: WeatherMatch = "all",
    duration: str = ONE_HOUR,
) -> DataFrame:
    """Join weather to hourly city statistics. The windows do not overlap, so an equi-join is sufficient.

    ``all``
        One row per observation in the hour, so an hour can be dropped or duplicated.
    ``latest``
        One row per hour that has an observation, using the latest one.
    ``carried``
        One row per hour, forward-filled with the city's latest observation before the hour ends, however old, and its
        ``weather_timestamp``.
    """
    weather = observations.withColumn(
        "timestamp", F.window("weather_timestamp", duration).start
    )
    if match == "all":
        return skew_join(hourly_stats, weather, CITY_HOUR_KEY).select(*HISTORY_COLUMNS)

    weather = latest(
        weather, CITY_HOUR_KEY, ["weather_timestamp", "message_id"], WEATHER_COLUMNS
    )
    if match == "latest":
        return hourly_stats.join(weather, CITY_HOUR_KEY).select(*HISTORY_COLUMNS)
    if match == "carried":
        return _forward_fill_weather(hourly_stats, weather)
    raise ValueError(f"match must be 'all', 'latest' or 'carried', not {match!r}")


def _forward_fill_weather(hourly_stats: DataFrame, weather: DataFrame) -> DataFrame:
    # Both sides have one row per city and hour, so the time range bounds the window size even for a very large city.
    fill_window = (
        Window.partitionBy("city_name")
        .orderBy("timestamp")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    reports = weather.select(
        *CITY_HOUR_KEY, F.struct(*WEATHER_COLUMNS, "weather_timestamp").alias("report")
    )
    return (
        hourly_stats.withColumn("has_readings", F.lit(True))
        .join(reports, CITY_HOUR_KEY, "full")
        .withColumn("report", F.last("report", ignorenulls=True).over(fill_window))
        .filter("has_readings")
        .select("*", "report.*")
        .select(*HISTORY_COLUMNS, "weather_timestamp")
    )


def weather_coverage(status_messages: DataFrame, observations: DataFrame) -> DataFrame:
    """Report, per city name and hour, whether the weather join would keep, drop or duplicate that hour."""
    status_events = status_messages.select(
        "city_name", "sent_at", F.lit(True).alias("is_status")
    )
    weather_events = observations.filter(F.col("city_name").isNotNull()).select(
        "city_name",
        F.col("weather_timestamp").alias("sent_at"),
        F.lit(False).alias("is_status"),
    )
    outcome = (
        F.when(F.col("status_messages") == 0, "no_status")
        .when(F.col("observations") == 0, "no_weather")
        .when(F.col("observations") == 1, "matched")
        .otherwise("repeated")
    )
    return (
        status_events.unionByName(weather_events)
        .groupBy("city_name", hour_start("sent_at").alias("timestamp"))
        .agg(
            F.count_if("is_status").alias("status_messages"),
            F.count_if(~F.col("is_status")).alias("observations"),
        )
        .withColumn("outcome", outcome)
    )


def station_weather_correlation(
    readings: DataFrame, listings: DataFrame, observations: DataFrame
) -> DataFrame:
    """Correlate each station's hourly mean utilisation with the hourly mean of each weather variable in its city.

    Null precipitation is treated as 0. The correlation is null if either series varies only by rounding noise.
    """
    weather = (
        observations.fillna({"precipitation": 0.0})
        .groupBy("city_name", hour_start("weather_timestamp").alias("timestamp"))
        .agg(*(F.avg(name).alias(name) for name in WEATHER_COLUMNS))
    )
    rate = F.col("average_rate")
    value = F.col("value")
    both_have_variance = (F.stddev_samp(rate) >= _MIN_DEVIATION) & (
        F.stddev_samp(value) >= _MIN_DEVIATION
    )
    return (
        skew_join(
            station_hourly_utilisation(readings, listings), weather, CITY_HOUR_KEY
        )
        .unpivot([*STATION_KEY, "average_rate"], WEATHER_COLUMNS, "variable", "value")
        .filter(rate.isNotNull() & value.isNotNull())
        .groupBy(*STATION_KEY, "variable")
        .agg(
            F.count("*").alias("hours"),
            F.when(both_have_variance, pearson(value, rate, _MIN_HOURS)).alias(
                "correlation"
            ),
        )
    )
