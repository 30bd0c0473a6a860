"""Station-level queries for metadata, utilisation and activity."""

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockpulse.columns import STATION_KEY
from dockpulse.jobs.ingestion import get_station_catalog, update_station_catalog
from dockpulse.operators import activity, stations, summary, utilisation
from dockpulse.operators.decoding import decode_capacities, decode_readings
from dockpulse.plans import inputs
from dockpulse.sources.tables import read_table
from dockpulse.storage import create_temp_dir

_RATED = [
    "message_id",
    "position",
    *STATION_KEY,
    "status_timestamp",
    "num_bikes_available",
    "capacity",
    "utilization_rate",
]
_CATALOG_LOADS = 3


def _load_capacities(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode_capacities(
        stations.deduplicate_messages(read_table(spark, data_dir, "station_info_feed"))
    )


def _load_distinct_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode_readings(
        stations.deduplicate_messages(
            read_table(spark, data_dir, "station_status_feed")
        )
    )


def _split_by_arrival_order(messages: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split the messages into at most ``num_batches`` contiguous ``message_id`` ranges."""
    min_id, max_id = messages.agg(F.min("message_id"), F.max("message_id")).first()
    if min_id is None:
        return []
    bounds = [
        min_id + (max_id + 1 - min_id) * index // num_batches
        for index in range(num_batches + 1)
    ]
    return [
        messages.filter(F.col("message_id").between(low, high - 1))
        for low, high in pairwise(bounds)
        if low < high
    ]


def upsert_station_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the station information feed into a station catalog in batches, and return the catalog."""
    root = create_temp_dir(spark, "catalog")
    for batch in _split_by_arrival_order(
        read_table(spark, data_dir, "station_info_feed"), _CATALOG_LOADS
    ):
        update_station_catalog(batch, root)
    return get_station_catalog(spark, root).read().drop("message_id", "position")


def station_capacity_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's capacity history with validity intervals (SCD Type 2)."""
    return stations.capacity_history(_load_capacities(spark, data_dir))


def station_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute utilisation for each reading of a listed station, using the station's latest capacity."""
    rates = utilisation.station_utilisation(
        inputs.readings(spark, data_dir), inputs.listings(spark, data_dir)
    )
    return rates.select(*_RATED)


def station_utilisation_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute utilisation using the capacity as of each reading, so rates stay correct when stations are resized."""
    rates = utilisation.station_utilisation_as_of(
        inputs.readings(spark, data_dir), _load_capacities(spark, data_dir)
    )
    return rates.select(*_RATED, "listed_at")


def station_hourly_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute utilisation statistics per station and hour."""
    return utilisation.station_hourly_utilisation(
        inputs.readings(spark, data_dir), inputs.listings(spark, data_dir)
    )


def station_rate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each station as unlisted, not reporting, without capacity, out of range or OK."""
    return stations.audit_rates(
        inputs.readings(spark, data_dir), inputs.listings(spark, data_dir)
    )


def station_weather_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between each station's hourly utilisation and each weather variable."""
    return summary.station_weather_correlation(
        inputs.readings(spark, data_dir),
        inputs.listings(spark, data_dir),
        inputs.observations(spark, data_dir),
    )


def empty_and_full_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the periods when a station had no available bikes or no available docks."""
    return activity.find_empty_and_full_periods(
        _load_distinct_readings(spark, data_dir)
    )


def station_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bikes taken and returned per station and day, and rank stations within each city."""
    return activity.compute_station_turnover(_load_distinct_readings(spark, data_dir))


def approx_active_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts of reporting stations and empty stations per hour, per day and overall."""
    return activity.approx_active_stations(inputs.readings(spark, data_dir))
