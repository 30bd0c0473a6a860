"""Station-level operators: latest listings and readings, and capacity history."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockpulse.columns import STATION_KEY
from dockpulse.functions.numbers import utilisation_rate
from dockpulse.operators.decoding import explode_listings, payload_text
from dockpulse.operators.joins import lookup_join
from dockpulse.operators.reuse import materialise
from dockpulse.operators.sequences import (
    latest,
    find_runs,
    time_slice,
    with_ordinal_and_next_time,
)

# The "latest" record is the one that sorts last by these columns.
ARRIVAL_ORDER = ["message_id", "position"]
LISTING_ORDER = ["sent_at", *ARRIVAL_ORDER]
READING_ORDER = ["status_timestamp", *ARRIVAL_ORDER]

_LISTING_COLUMNS = ["name", "lat", "lon", "capacity"]
_AVAILABILITY_COLUMNS = ["num_bikes_available", "num_docks_available"]

_LAST_UPDATED_PATTERN = r'"last_updated"\s*:\s*[1-9]\d*'


def drop_null_station_ids(df: DataFrame) -> DataFrame:
    """Drop listings or readings with a null ``station_id``."""
    return df.filter(F.col("station_id").isNotNull())


def deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Deduplicate messages by city, time and payload, keeping the last to arrive. Only digests are aggregated.

    Use this upstream of operators that break a station's ties within one task, so that a burst of duplicates
    cannot overload that task.
    """
    dedup_key = ["city_name", "sent_at", "digest"]
    hashed = messages.withColumn("digest", F.unhex(F.md5("payload")))
    counts = hashed.groupBy(*dedup_key).agg(
        F.max("message_id").alias("last_id"), F.count("*").alias("copies")
    )
    flagged = lookup_join(hashed, counts.filter("copies > 1"), dedup_key, "left")
    return flagged.filter("last_id IS NULL OR message_id = last_id").select(
        *messages.columns
    )


def _normalised_payload() -> Column:
    return F.regexp_replace(payload_text(), _LAST_UPDATED_PATTERN, '"last_updated":1')


def drop_unchanged_station_lists(messages: DataFrame) -> DataFrame:
    """Drop information messages that match their city's previous message, ignoring ``last_updated``.

    The capacities in effect at any time are unchanged. Only digests are shuffled, duplicates are merged before
    sorting, and each city is partitioned into time slices, each of which keeps its first message.
    """
    join_key = ["city_name", "sent_at", "message_id"]
    digest = F.unhex(F.md5(_normalised_payload())).alias("digest")
    digests = messages.groupBy("city_name", "sent_at", digest).agg(
        F.max("message_id").alias("message_id")
    )
    slice_window = Window.partitionBy("city_name", time_slice("sent_at")).orderBy(
        "sent_at", "message_id"
    )
    flagged = digests.withColumn(
        "repeats", F.lag("digest").over(slice_window) == F.col("digest")
    )
    return lookup_join(
        messages,
        flagged.filter("repeats IS NOT TRUE").select(*join_key),
        join_key,
        "left_semi",
    )


def distinct_station_lists(
    messages: DataFrame, by: Sequence[str] = ("city_name",)
) -> DataFrame:
    """Deduplicate information messages that differ only in ``last_updated``, without parsing them.

    A network's station list is resent on every poll and rarely changes, so this avoids nearly all JSON
    parsing. Each output row has the ``sent_at`` and ``message_id`` of the latest message in its group,
    plus ``first_sent_at`` and the number of ``copies``.
    """
    # Pack the timestamp and id into one decimal: the maximum of a struct would force a sort aggregate
    # over the payloads, whereas the maximum of a number allows a hash aggregate.
    id_range = F.expr(f"{2**64}BD")
    min_id = F.lit(-(2**63))
    micros = F.unix_micros("sent_at").cast("decimal(18, 0)")
    sort_key = micros * id_range + (F.col("message_id").cast("decimal(20, 0)") - min_id)
    return messages.groupBy(*by, _normalised_payload().alias("payload")).agg(
        F.count("*").alias("copies"),
        F.min("sent_at").alias("first_sent_at"),
        F.max("sent_at").alias("sent_at"),
        (F.pmod(F.max(sort_key), id_range) + min_id).cast("bigint").alias("message_id"),
    )


def distinct_listings(messages: DataFrame) -> DataFrame:
    """Explode :func:`distinct_station_lists` into listings, with ``copies`` and ``first_sent_at``.

    Each station's latest listing is the same as it would be without deduplication.
    """
    return explode_listings(distinct_station_lists(messages))


def latest_listings(listings: DataFrame) -> DataFrame:
    """Return the name, coordinates and capacity from each station's latest listing, including nulls."""
    return latest(
        drop_null_station_ids(listings), STATION_KEY, LISTING_ORDER, _LISTING_COLUMNS
    ).drop(*LISTING_ORDER)


def latest_capacities(listings: DataFrame) -> DataFrame:
    """Return the ``capacity`` from each station's latest listing, even if it is null."""
    return latest(
        drop_null_station_ids(listings), STATION_KEY, LISTING_ORDER, ["capacity"]
    ).drop(*LISTING_ORDER)


def latest_readings(readings: DataFrame) -> DataFrame:
    """Return the latest reading for each station."""
    return latest(
        drop_null_station_ids(readings),
        STATION_KEY,
        READING_ORDER,
        _AVAILABILITY_COLUMNS,
    )


def catalog_entries(messages: DataFrame) -> DataFrame:
    """Convert a batch of information messages into catalog entries for :func:`merge_catalog`."""
    return drop_null_station_ids(distinct_listings(messages)).select(
        *STATION_KEY,
        F.col("first_sent_at").alias("first_listed_at"),
        F.col("sent_at").alias("last_listed_at"),
        "message_id",
        "position",
        *_LISTING_COLUMNS,
    )


def merge_catalog(stored: DataFrame, entries: DataFrame) -> DataFrame:
    """Upsert ``entries`` into ``stored``, keeping each station's latest attributes and earliest listing time.

    Entries retain their listing's message id and position, so the merge is idempotent and independent of
    load order.
    """
    order_cols = ["last_listed_at", "message_id", "position"]
    return (
        stored.unionByName(entries)
        .groupBy(*STATION_KEY)
        .agg(
            F.min("first_listed_at").alias("first_listed_at"),
            F.max_by(
                F.struct(*order_cols, *_LISTING_COLUMNS), F.struct(*order_cols)
            ).alias("newest"),
        )
        .select(*STATION_KEY, "first_listed_at", "newest.*")
    )


def capacity_history(listings: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each station's capacity. Absence from a station list does not close a version."""
    periods = materialise(
        find_runs(
            drop_null_station_ids(listings),
            STATION_KEY,
            "sent_at",
            "capacity",
            ties=ARRIVAL_ORDER,
        )
    )
    return with_ordinal_and_next_time(periods, STATION_KEY, "first_time").select(
        *STATION_KEY,
        F.col("ordinal").cast("int").alias("version"),
        "capacity",
        F.col("first_time").alias("valid_from"),
        F.col("next_time").alias("valid_to"),
        F.col("length").alias("polls"),
    )


def latest_station_state(readings: DataFrame, listings: DataFrame) -> DataFrame:
    """Join each station's latest reading and listing, keeping those with a non-null bike count and positive capacity."""
    return (
        latest_readings(readings)
        .join(latest_listings(listings), STATION_KEY)
        .filter(F.col("num_bikes_available").isNotNull() & (F.col("capacity") > 0))
    )


def city_current_utilisation(readings: DataFrame, listings: DataFrame) -> DataFrame:
    """Compute each city's current utilisation by aggregating :func:`latest_station_state`."""
    total_bikes = F.sum("num_bikes_available")
    total_capacity = F.sum("capacity")
    return (
        latest_station_state(readings, listings)
        .groupBy("city_name")
        .agg(
            F.count("*").alias("stations"),
            total_bikes.alias("bikes"),
            total_capacity.alias("capacity"),
            utilisation_rate(total_bikes, total_capacity).alias("utilization_rate"),
            F.count_if(F.col("num_bikes_available") == 0).alias("empty_stations"),
            F.count_if(F.col("num_docks_available") == 0).alias("full_stations"),
            F.max("status_timestamp").alias("as_of"),
        )
    )


def audit_rates(readings: DataFrame, listings: DataFrame) -> DataFrame:
    """Report a data quality ``finding`` per station, showing whether it is dropped from or distorts the hourly summary."""
    bikes = F.col("num_bikes_available")
    capacity = F.col("capacity")

    def count_readings_if(condition: Column) -> Column:
        return F.zeroifnull(F.sum(F.when(condition, F.col("count"))))

    finding = (
        F.when(F.col("listed").isNull(), "unlisted")
        .when(F.col("readings") == 0, "silent")
        .when(F.zeroifnull(capacity) == 0, "no_capacity")
        .when(F.col("out_of_range") > 0, "out_of_range")
        .otherwise("ok")
    )
    return (
        drop_null_station_ids(readings)
        .groupBy(*STATION_KEY, bikes)
        .count()
        .join(
            latest_capacities(listings).withColumn("listed", F.lit(True)),
            STATION_KEY,
            "full",
        )
        .groupBy(*STATION_KEY, capacity, "listed")
        .agg(
            F.zeroifnull(F.sum("count")).alias("readings"),
            count_readings_if(bikes.isNull()).alias("null_bikes"),
            count_readings_if((bikes < 0) | (bikes > capacity)).alias("out_of_range"),
        )
        .withColumn("finding", finding)
        .drop("listed")
    )
