"""Forecast each station's mean utilisation rate for the next hour from its readings in the current hour.

A station's next-hour rate tends to follow its last reading, so the model is a single linear regression for all
stations, with two features: the hour's last rate and its deviation from the hourly mean.
"""

from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockpulse.columns import STATION_KEY
from dockpulse.functions.numbers import utilisation_rate
from dockpulse.functions.times import hour_start
from dockpulse.ml.features import load_fill_values, save_fill_values
from dockpulse.operators.reuse import materialise
from dockpulse.operators.sequences import with_key_hash
from dockpulse.operators.stations import (
    READING_ORDER,
    drop_null_station_ids,
    latest_capacities,
)


@dataclass(frozen=True)
class StationForecast:
    """Linear model ``intercept + level * last_rate + drift * (last_rate - average_rate)``. Defaults to the last rate."""

    intercept: float = 0.0
    level: float = 1.0
    drift: float = 0.0

    def predict(self, station_hours: DataFrame) -> DataFrame:
        """Add ``prediction`` to the output of :func:`aggregate_station_hours`."""
        last_rate = F.col("last_rate")
        drift = F.col("last_rate") - F.col("average_rate")
        return station_hours.withColumn(
            "prediction", self.intercept + self.level * last_rate + self.drift * drift
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the three coefficients as a new table."""
        save_fill_values(spark, asdict(self), path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "StationForecast":
        """Load the model written by :meth:`save`."""
        return cls(**load_fill_values(spark, path))


def aggregate_station_hours(readings: DataFrame, listings: DataFrame) -> DataFrame:
    """Compute ``average_rate``, ``last_rate`` and ``next_rate`` (the next hour's mean) for each station-hour with a rate."""
    bikes = F.col("num_bikes_available")
    hourly_bikes = (
        with_key_hash(
            drop_null_station_ids(readings).filter(bikes.isNotNull()), STATION_KEY
        )
        .groupBy(
            "key_hash", *STATION_KEY, hour_start("status_timestamp").alias("timestamp")
        )
        .agg(
            F.avg(bikes).alias("average"),
            F.max_by(bikes, F.struct(*READING_ORDER)).alias("last"),
        )
    )
    rates = (
        utilisation_rate(name, "capacity").alias(f"{name}_rate")
        for name in ("average", "last")
    )
    station_hours = hourly_bikes.join(
        latest_capacities(listings).filter("capacity != 0"), STATION_KEY
    )
    station_hours = materialise(station_hours.select(*STATION_KEY, "timestamp", *rates))
    previous_hour = hour_start("timestamp", -1).alias("timestamp")
    next_rates = station_hours.select(
        *STATION_KEY, previous_hour, F.col("average_rate").alias("next_rate")
    )
    return station_hours.join(next_rates, [*STATION_KEY, "timestamp"], "left")


def fit_station_forecast(station_hours: DataFrame) -> StationForecast:
    """Fit by least squares on rows with a non-null ``next_rate``, using a single aggregation of means and covariances.

    The target is the change from the last rate, so coefficients the data leaves undetermined keep their defaults.
    """
    last_rate = F.col("last_rate")
    terms = [
        last_rate,
        last_rate - F.col("average_rate"),
        F.col("next_rate") - last_rate,
    ]
    means, covariances = (
        station_hours.filter(F.col("next_rate").isNotNull())
        .agg(
            F.array(*map(F.avg, terms)),
            F.array(*(F.covar_pop(a, b) for a in terms[:2] for b in terms)),
        )
        .first()
    )
    if means[0] is None:
        return StationForecast()
    normal_equations = np.reshape(covariances, (2, 3))
    slopes = np.linalg.lstsq(
        normal_equations[:, :2], normal_equations[:, 2], rcond=1e-10
    )[0]
    return StationForecast(
        float(means[2] - slopes @ means[:2]), float(1 + slopes[0]), float(slopes[1])
    )
