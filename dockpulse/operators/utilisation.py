"""Utilisation rates per reading, with hourly statistics by station or city.

The rate is available bikes as a percentage of capacity. It is never clamped and does not depend on free docks.
Statistics weight all stations and polls within an hour equally, and ignore null rates.
"""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockpulse.columns import CITY_HOUR_KEY, STATION_KEY, UTILISATION_COLUMNS
from dockpulse.feeds import INFO_FEED
from dockpulse.functions.numbers import utilisation_rate
from dockpulse.functions.statistics import (
    sample_stddev,
    total_sum_of_squares,
    weighted_mean,
    weighted_sum_of_squares,
)
from dockpulse.functions.times import hour_start, period_index, utc_date
from dockpulse.operators.joins import as_of_join, lookup_join
from dockpulse.operators.stations import (
    LISTING_ORDER,
    drop_null_station_ids,
    latest_capacities,
)

SnapshotMode = Literal["latest", "all"]

ONE_HOUR = "60 minutes"

_POLLS_PER_SLOT = 4
_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}
_QUANTILE_ACCURACY = 1000


def with_utilisation_rate(df: DataFrame) -> DataFrame:
    """Add ``utilization_rate``, computed from ``num_bikes_available`` and ``capacity``."""
    return df.withColumn(
        "utilization_rate", utilisation_rate("num_bikes_available", "capacity")
    )


def station_utilisation(readings: DataFrame, listings: DataFrame) -> DataFrame:
    """Compute utilisation for batch or streaming readings using each station's latest capacity.

    Readings with no matching listing are dropped.
    """
    return with_utilisation_rate(
        lookup_join(readings, latest_capacities(listings), STATION_KEY)
    )


def station_utilisation_as_of(readings: DataFrame, listings: DataFrame) -> DataFrame:
    """Compute utilisation using the station's capacity as of each reading's timestamp.

    Readings with no listing at or before their timestamp are dropped.
    """
    capacities = drop_null_station_ids(listings).select(
        *STATION_KEY, *LISTING_ORDER, "capacity"
    )
    joined = as_of_join(
        drop_null_station_ids(readings),
        capacities,
        STATION_KEY,
        "status_timestamp",
        LISTING_ORDER,
    )
    listing = F.col("in_force")
    return with_utilisation_rate(
        joined.filter(listing.isNotNull())
        .withColumns({"capacity": listing.capacity, "listed_at": listing.sent_at})
        .drop("in_force")
    )


def station_utilisation_by_poll(
    readings: DataFrame, listings: DataFrame, keys: Sequence[str] = STATION_KEY
) -> DataFrame:
    """Compute utilisation by range-joining each reading to its station's listings within one poll interval.

    A listing matches if it was sent at the reading's timestamp or less than one poll interval earlier.
    The join key includes a time bucket to limit the candidate listings per reading. A listing whose validity
    interval spans two buckets is exploded into both. Adaptive query execution splits skewed buckets.
    """

    def time_bucket(timestamp: Column) -> Column:
        return period_index(timestamp, _POLLS_PER_SLOT * INFO_FEED.poll_seconds)

    read_at = F.col("status_timestamp")
    listed_at = F.col("sent_at")
    poll_interval = F.expr(f"INTERVAL {INFO_FEED.poll_seconds} SECONDS")
    bucketed_listings = listings.withColumn(
        "slot",
        F.explode(
            F.sequence(time_bucket(listed_at), time_bucket(listed_at + poll_interval))
        ),
    )
    candidates = readings.withColumn("slot", time_bucket(read_at)).join(
        bucketed_listings.hint("merge"), [*keys, "slot"]
    )
    return with_utilisation_rate(
        candidates.filter(
            (listed_at <= read_at) & (listed_at > read_at - poll_interval)
        ).drop("slot", "sent_at")
    )


def station_hour_moments(
    readings: DataFrame,
    listings: DataFrame,
    snapshots: SnapshotMode = "latest",
    duration: str = ONE_HOUR,
) -> DataFrame:
    """Count readings and compute the rate's count, mean, sum of squares, min and max per listed station and hour.

    With ``snapshots="all"``, each reading contributes a rate for every listing of its station instead of just the
    latest. The pairs are never materialised: a rate is the product of the bike count and ``100 / capacity``, so its
    moments over all pairs can be derived from the moments of each factor. In both modes, readings are
    pre-aggregated to one row per station and hour before any shuffle.
    """
    if snapshots not in ("latest", "all"):
        raise ValueError(f"snapshots must be 'latest' or 'all', not {snapshots!r}")
    capacities = (
        latest_capacities(listings)
        if snapshots == "latest"
        else drop_null_station_ids(listings)
    )

    bikes = F.col("num_bikes_available").cast("double")
    bike_moments = (
        drop_null_station_ids(readings)
        .groupBy(
            *STATION_KEY,
            F.window("status_timestamp", duration).start.alias("timestamp"),
        )
        .agg(
            F.count("*").alias("readings"),
            F.count(bikes).alias("bike_counts"),
            F.avg(bikes).alias("mean_bikes"),
            total_sum_of_squares(bikes).alias("bike_squares"),
            F.min(bikes).alias("fewest_bikes"),
            F.max(bikes).alias("most_bikes"),
        )
    )
    # Bike counts and capacities can be negative, so any of the four min/max combinations can give the min or max rate.
    candidate_extrema = [
        utilisation_rate(bikes_col, capacity_col)
        for bikes_col in ("fewest_bikes", "most_bikes")
        for capacity_col in ("lightest_capacity", "heaviest_capacity")
    ]
    mean = F.col("mean_bikes") * F.col("mean_weight")
    sum_of_squares = F.expr(
        "bike_squares * (weight_squares + weights * mean_weight * mean_weight)"
        " + weight_squares * bike_counts * mean_bikes * mean_bikes"
    )
    return bike_moments.join(_capacity_moments(capacities), STATION_KEY).select(
        *STATION_KEY,
        "timestamp",
        "readings",
        (F.col("bike_counts") * F.col("weights")).alias("rates"),
        F.when(F.greatest(*candidate_extrema) > F.least(*candidate_extrema), mean)
        .otherwise(candidate_extrema[0])
        .alias("mean_rate"),
        sum_of_squares.alias("rate_squares"),
        F.least(*candidate_extrema).alias("min_rate"),
        F.greatest(*candidate_extrema).alias("max_rate"),
    )


def _capacity_moments(listings: DataFrame) -> DataFrame:
    """Compute the count, mean and sum of squares of the per-bike weight, ``100 / capacity``, for each station.

    Also return the capacities with the minimum and maximum weight.
    """
    frequency = F.col("copies") if "copies" in listings.columns else F.lit(1)
    weight = F.try_divide(F.lit(100.0), "capacity")
    return listings.groupBy(*STATION_KEY).agg(
        F.sum(F.when(weight.isNotNull(), frequency).otherwise(0)).alias("weights"),
        weighted_mean(weight, frequency).alias("mean_weight"),
        weighted_sum_of_squares(weight, frequency).alias("weight_squares"),
        F.min_by("capacity", weight).alias("lightest_capacity"),
        F.max_by("capacity", weight).alias("heaviest_capacity"),
    )


def _sample_stddev(count: Column, sum_of_squares: Column) -> Column:
    """Compute the sample standard deviation from a count and the sum of squared deviations from the mean."""
    return F.when(count > 1, F.sqrt(sum_of_squares / (count - 1)))


def station_hourly_utilisation(
    readings: DataFrame, listings: DataFrame, duration: str = ONE_HOUR
) -> DataFrame:
    """Compute the rate's mean, max, min and sample standard deviation per station and hour."""
    return station_hour_moments(readings, listings, duration=duration).select(
        *STATION_KEY,
        "timestamp",
        "readings",
        F.col("mean_rate").alias("average_rate"),
        "max_rate",
        "min_rate",
        _sample_stddev(F.col("rates"), F.col("rate_squares")).alias("std_dev_rate"),
    )


def hourly_utilisation(
    readings: DataFrame,
    listings: DataFrame,
    snapshots: SnapshotMode = "latest",
    duration: str = ONE_HOUR,
) -> DataFrame:
    """Compute the rate's mean, max, min and sample standard deviation per city and hour.

    The result also includes the underlying reading, rate and station counts.
    """
    rate_count = F.sum("rates")
    mean_and_count = (F.col("mean_rate"), F.col("rates"))
    stddev = _sample_stddev(
        rate_count, F.sum("rate_squares") + weighted_sum_of_squares(*mean_and_count)
    )
    statistics = _alias_statistics(
        weighted_mean(*mean_and_count), F.max("max_rate"), F.min("min_rate"), stddev
    )
    return (
        station_hour_moments(readings, listings, snapshots, duration)
        .groupBy(*CITY_HOUR_KEY)
        .agg(
            F.sum("readings").alias("readings"),
            rate_count.alias("rated_readings"),
            F.count("*").alias("stations"),
            *statistics,
        )
    )


def hourly_utilisation_as_of(readings: DataFrame, listings: DataFrame) -> DataFrame:
    """Compute utilisation statistics per city and hour, using the capacity as of each reading's timestamp."""
    rates = station_utilisation_as_of(
        readings.select(*STATION_KEY, "status_timestamp", "num_bikes_available"),
        listings,
    )
    return rates.groupBy(
        "city_name", hour_start("status_timestamp").alias("timestamp")
    ).agg(*rate_statistics())


def rate_statistics(frequency: Column | None = None) -> list[Column]:
    """Return aggregate expressions for the mean, max, min and sample standard deviation of ``utilization_rate``.

    Rows are weighted by ``frequency`` if given; otherwise each row counts once.
    """
    rate = F.col("utilization_rate")
    if frequency is None:
        return _alias_statistics(
            weighted_mean(rate, F.lit(1)), F.max(rate), F.min(rate), sample_stddev(rate)
        )
    stddev = _sample_stddev(
        F.sum(F.when(rate.isNotNull(), frequency)),
        weighted_sum_of_squares(rate, frequency),
    )
    return _alias_statistics(
        weighted_mean(rate, frequency), F.max(rate), F.min(rate), stddev
    )


def _alias_statistics(
    mean: Column, maximum: Column, minimum: Column, stddev: Column
) -> list[Column]:
    return [
        value.alias(name)
        for value, name in zip(
            (mean, maximum, minimum, stddev), UTILISATION_COLUMNS, strict=True
        )
    ]


def approx_rate_quantiles(rates: DataFrame) -> DataFrame:
    """Compute the rate's approximate p10, p50, p90 and p99 per city and UTC day, with a rank error of 0.1%."""
    quantiles = F.percentile_approx(
        "utilization_rate", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        rates.filter(F.col("utilization_rate").isNotNull())
        .groupBy("city_name", utc_date("status_timestamp").alias("day"))
        .agg(
            F.count("*").alias("rates"),
            *(quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)),
        )
    )
