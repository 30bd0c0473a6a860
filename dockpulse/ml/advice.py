"""Rebalancing recommendations for stations expected to run low on bikes or free docks in the next hour."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockpulse.columns import STATION_KEY, WEATHER_COLUMNS
from dockpulse.functions.times import HOUR, hour_start, seconds_between
from dockpulse.ml.forest import UtilisationModel
from dockpulse.operators.rebalancing import plan_moves
from dockpulse.operators.reuse import materialise
from dockpulse.operators.sequences import latest

DELIVER = "deliver"
COLLECT = "collect"
INSPECT = "inspect"
LEAVE = "leave"


@dataclass(frozen=True)
class ServiceLevel:
    """The target fill range, in percent, that keeps both bikes and docks available, and the maximum reading age."""

    lowest_rate: float = 20.0
    highest_rate: float = 80.0
    max_age_seconds: int = HOUR


DEFAULT_SERVICE_LEVEL = ServiceLevel()


def forecast_city_utilisation(
    model: UtilisationModel, stations: DataFrame, observations: DataFrame
) -> DataFrame:
    """Forecast each city's utilisation rate for the hour after ``as_of``, the time of its latest reading.

    ``predicted_change`` is that prediction minus the one for the current hour, in percentage points. Both
    use the city's latest weather, falling back to average weather if it has none.
    """
    latest_weather = latest(
        observations,
        ["city_name"],
        ["weather_timestamp", "message_id"],
        WEATHER_COLUMNS,
    )
    model_input = (
        stations.groupBy("city_name")
        .agg(F.max("status_timestamp").alias("as_of"))
        .join(latest_weather, "city_name", "left")
        .withColumn(
            "timestamp",
            F.explode(F.array(hour_start("as_of"), hour_start("as_of", hours_later=1))),
        )
    )
    current_rate = F.min_by("prediction", "timestamp")
    next_rate = F.max_by("prediction", "timestamp")
    return (
        model.predict(model_input)
        .groupBy("city_name", "as_of")
        .agg(
            F.max("timestamp").alias("forecast_hour"),
            next_rate.alias("predicted_city_rate"),
            (next_rate - current_rate).alias("predicted_change"),
        )
    )


def build_station_recommendations(
    model: UtilisationModel,
    stations: DataFrame,
    observations: DataFrame,
    service_level: ServiceLevel = DEFAULT_SERVICE_LEVEL,
) -> DataFrame:
    """Recommend an ``action`` and the ``bikes_to_move`` before the next hour for each of the current ``stations``.

    The model has no city or station features, so only its predicted change is applied to a station's
    current fill level. Bikes should be delivered or collected until ``expected_bikes`` is within the service
    level. The action is ``urgent`` if the station would otherwise be empty or full. Stations with a stale or
    negative reading are flagged for inspection instead.
    """
    stations = materialise(stations)
    bikes = F.col("num_bikes_available")
    capacity = F.col("capacity")
    expected = F.col("expected_bikes")
    min_bikes = F.ceil(capacity * service_level.lowest_rate / 100)
    max_bikes = F.greatest(
        F.floor(capacity * service_level.highest_rate / 100), min_bikes
    )
    is_unreliable = (
        seconds_between("status_timestamp", "as_of") > service_level.max_age_seconds
    ) | (bikes < 0)
    rebalance_action = (
        F.when(expected < min_bikes, DELIVER)
        .when(expected > max_bikes, COLLECT)
        .otherwise(LEAVE)
    )
    action = F.when(is_unreliable, INSPECT).otherwise(rebalance_action)
    bikes_to_move = F.when(action == DELIVER, min_bikes - expected).when(
        action == COLLECT, F.least(expected - max_bikes, bikes)
    )
    projected_bikes = F.greatest(
        F.round(bikes + capacity * F.col("predicted_change") / 100), F.lit(0)
    )
    return (
        stations.join(
            forecast_city_utilisation(model, stations, observations), "city_name"
        )
        .withColumn("expected_bikes", projected_bikes.cast("bigint"))
        .select(
            *STATION_KEY,
            "name",
            "lat",
            "lon",
            "status_timestamp",
            bikes,
            capacity,
            "forecast_hour",
            "predicted_city_rate",
            "predicted_change",
            expected,
            action.alias("action"),
            F.zeroifnull(bikes_to_move).alias("bikes_to_move"),
            (
                action.isin(DELIVER, COLLECT)
                & ((expected == 0) | (expected >= capacity))
            ).alias("urgent"),
        )
    )


def recommend_moves(recommendations: DataFrame) -> DataFrame:
    """Plan station-to-station moves for :func:`build_station_recommendations`, limited to each city's own bikes."""
    bikes = F.col("bikes_to_move")
    return plan_moves(
        recommendations.withColumn(
            "surplus", F.when(F.col("action") == COLLECT, bikes).otherwise(-bikes)
        )
    )
