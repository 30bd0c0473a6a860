"""Station activity from the status feed: empty and full periods, turnover and active station counts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockpulse.columns import STATION_KEY
from dockpulse.functions.times import MINUTE, day_start, hour_start, utc_date
from dockpulse.operators.reuse import materialise
from dockpulse.operators.sequences import partition_by_time_slice, find_runs, with_rank
from dockpulse.operators.stations import ARRIVAL_ORDER, drop_null_station_ids

# 2**14 HyperLogLog registers give a standard error of 0.8% using at most 16 kB per sketch.
_SKETCH_BITS = 14


def find_empty_and_full_periods(
    readings: DataFrame, max_gap_seconds: int = 15 * MINUTE
) -> DataFrame:
    """Return the periods in which a station was empty (no bikes) or full (no free docks). Empty takes precedence.

    A gap between readings longer than ``max_gap_seconds`` ends a period, since the state during the gap is unknown.
    """
    state = F.when(F.col("num_bikes_available") == 0, "empty").when(
        F.col("num_docks_available") == 0, "full"
    )
    states = drop_null_station_ids(readings).withColumn("state", state)
    return (
        find_runs(
            states,
            STATION_KEY,
            "status_timestamp",
            "state",
            max_gap_seconds,
            ties=ARRIVAL_ORDER,
        )
        .filter(F.col("state").isNotNull())
        .select(
            *STATION_KEY,
            F.col("first_time").alias("started_at"),
            F.col("last_time").alias("last_seen_at"),
            "state",
            F.col("length").alias("readings"),
        )
    )


def compute_station_turnover(readings: DataFrame) -> DataFrame:
    """Count bikes taken and returned per station and UTC day, and rank stations by turnover per city and day.

    Only the net change between two polls is visible, so the counts are lower bounds on the number of trips.
    """

    def clip_at_zero(change: Column) -> Column:
        return F.greatest(change, F.lit(0))

    bikes = F.col("num_bikes_available")
    change = F.col("change")
    time_col = "status_timestamp"
    counts, slice_window = partition_by_time_slice(
        drop_null_station_ids(readings).filter(bikes >= 0),
        STATION_KEY,
        time_col,
        ties=ARRIVAL_ORDER,
    )
    slice_totals = (
        counts.withColumn("change", bikes - F.lag(bikes).over(slice_window))
        .groupBy("key_hash", *STATION_KEY, "slice", utc_date(time_col).alias("day"))
        .agg(
            F.sum(clip_at_zero(-change)).alias("taken"),
            F.sum(clip_at_zero(change)).alias("returned"),
            F.min_by(bikes, time_col).alias("opening"),
            F.max_by(bikes, time_col).alias("closing"),
        )
    )

    station_window = Window.partitionBy(*STATION_KEY).orderBy("day", "slice")
    daily_totals = materialise(
        slice_totals.withColumn(
            "change", F.col("opening") - F.lag("closing").over(station_window)
        )
        .groupBy(*STATION_KEY, "day")
        .agg(
            F.sum(F.col("taken") + clip_at_zero(-change)).alias("bikes_taken"),
            F.sum(F.col("returned") + clip_at_zero(change)).alias("bikes_returned"),
        )
        .withColumn("turnover", F.col("bikes_taken") + F.col("bikes_returned"))
    )
    return with_rank(
        daily_totals, ["city_name", "day"], "turnover", "city_rank"
    ).select(*STATION_KEY, "day", "bikes_taken", "bikes_returned", "city_rank")


def approx_active_stations(readings: DataFrame) -> DataFrame:
    """Estimate the distinct counts of reporting stations and empty stations per hour, per day and overall.

    HyperLogLog sketches are built once at the hourly grain, then merged for the daily and overall counts.
    """
    station_hash = F.xxhash64(*STATION_KEY)
    hourly = materialise(
        drop_null_station_ids(readings)
        .groupBy(hour_start("status_timestamp").alias("period_start"))
        .agg(
            F.count("*").alias("readings"),
            F.hll_sketch_agg(station_hash, _SKETCH_BITS).alias("stations"),
            F.hll_sketch_agg(
                F.when(F.col("num_bikes_available") == 0, station_hash), _SKETCH_BITS
            ).alias("empty_stations"),
        )
    )
    sketch_cols = ("stations", "empty_stations")
    rollup_aggs = [
        F.zeroifnull(F.sum("readings")).alias("readings"),
        *(F.hll_union_agg(c).alias(c) for c in sketch_cols),
    ]
    daily = hourly.groupBy(day_start("period_start").alias("period_start")).agg(
        *rollup_aggs
    )
    return (
        hourly.withColumn("grain", F.lit("hour"))
        .unionByName(daily.withColumn("grain", F.lit("day")))
        .unionByName(
            hourly.agg(*rollup_aggs).withColumn("grain", F.lit("all")),
            allowMissingColumns=True,
        )
        .select(
            "grain",
            "period_start",
            "readings",
            *(F.hll_sketch_estimate(c).alias(c) for c in sketch_cols),
        )
    )
