"""Tables maintained by streaming upserts. Late data is always accepted."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dockpulse.columns import STATION_KEY
from dockpulse.functions.statistics import pearson
from dockpulse.operators.decoding import decode_readings
from dockpulse.operators.patterns import MIN_CORRELATION_PAIRS, unpivot_weather
from dockpulse.operators.reuse import materialise
from dockpulse.operators.sequences import latest
from dockpulse.operators.stations import latest_capacities, latest_readings
from dockpulse.operators.utilisation import with_utilisation_rate
from dockpulse.sources.merged_table import MergedTable, hash_partition
from dockpulse.streaming.sinks import RunConfig, merge_into_table

_STATION_STATE_SCHEMA = (
    "city_name string, station_id string, status_timestamp timestamp, num_bikes_available int, "
    "num_docks_available int, capacity int, utilization_rate double, message_id bigint, position int"
)
_CORRELATION_SCHEMA = "city_name string, variable string, pairs bigint, last_hour timestamp, correlation double"


def station_state_table(spark: SparkSession, root: str) -> MergedTable:
    """Return the table of each station's latest reading and rate. Message id and position break ties in later merges."""
    return MergedTable(
        spark, root, _STATION_STATE_SCHEMA, part=hash_partition("city_name")
    )


def start_station_state(
    status: DataFrame, listings: DataFrame, root: str, config: RunConfig
) -> StreamingQuery:
    """Start a query that upserts into :func:`station_state_table`. Unlisted stations are kept with a null capacity.

    The table is the only state: each batch is merged with the stored readings and the latest per station is kept,
    so a stale or replayed message has no effect.
    """
    capacities = materialise(latest_capacities(listings))

    def merge_latest_readings(existing: DataFrame, readings: DataFrame) -> DataFrame:
        merged = latest_readings(
            readings.unionByName(existing.select(*readings.columns))
        )
        return with_utilisation_rate(merged.join(capacities, STATION_KEY, "left"))

    table = station_state_table(status.sparkSession, root)
    return merge_into_table(
        decode_readings(status),
        table,
        merge_latest_readings,
        config,
        shrink=latest_readings,
    )


def correlation_table(spark: SparkSession, root: str) -> MergedTable:
    """Return the table of cumulative correlations between utilisation and each weather variable, per city."""
    return MergedTable(
        spark, root, _CORRELATION_SCHEMA, part=hash_partition("city_name")
    )


def start_history_correlation(
    history: DataFrame, root: str, config: RunConfig
) -> StreamingQuery:
    """Start a query that updates :func:`correlation_table` from a stream of history rows.

    State holds a few running moments per city and variable, so old files are never reread.
    """
    keys = ["city_name", "variable"]
    correlations = (
        unpivot_weather(history)
        .groupBy(*keys)
        .agg(
            F.count("*").alias("pairs"),
            F.max("timestamp").alias("last_hour"),
            pearson(F.col("value"), F.col("label"), MIN_CORRELATION_PAIRS).alias(
                "correlation"
            ),
        )
    )

    def merge_by_max_pair_count(existing: DataFrame, updates: DataFrame) -> DataFrame:
        return latest(
            updates.unionByName(existing), keys, ["pairs"], ["last_hour", "correlation"]
        )

    return merge_into_table(
        correlations,
        correlation_table(history.sparkSession, root),
        merge_by_max_pair_count,
        config,
    )
