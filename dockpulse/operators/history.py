"""Cast, clean, label, audit and merge the hourly history.

A *typed history* has the ten history columns with ``timestamp`` parsed. Unparseable timestamps and missing,
NaN or infinite numbers are null. Identifier columns such as ``row_id`` are passed through.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockpulse.columns import (
    CALENDAR_COLUMNS,
    CITY_HOUR_KEY,
    HISTORY_COLUMNS,
    HISTORY_NUMERIC_COLUMNS,
    MEAN_UTILISATION,
    WEATHER_COLUMNS,
)
from dockpulse.functions.numbers import finite_or_null, parse_decimal, truncate_to_int
from dockpulse.functions.statistics import has_multiple_values
from dockpulse.functions.times import (
    HOUR,
    day_of_week,
    hour_of_day,
    hour_start,
    is_weekend,
    parse_history_time,
    period_index,
)
from dockpulse.operators.joins import skew_join
from dockpulse.operators.reuse import with_column_evaluated_once
from dockpulse.operators.sequences import find_gaps, latest

# Fallback fill values for all-null weather columns. A history with no precipitation values is assumed to be dry.
DRY_WEATHER_DEFAULTS = {"precipitation": 0.0}


def cast_stored_history(df: DataFrame) -> DataFrame:
    """Convert a table with ``timestamp_text`` and numeric columns to a typed history."""
    parsed = with_column_evaluated_once(
        df, "timestamp", parse_history_time(F.col("timestamp_text"))
    )
    return parsed.withColumns(
        {name: finite_or_null(F.col(name)) for name in HISTORY_NUMERIC_COLUMNS}
    )


def cast_csv_history(raw_df: DataFrame) -> DataFrame:
    """Convert CSV string columns to a typed history, keeping the raw timestamp in ``timestamp_text``."""
    numeric_exprs = {
        name: parse_decimal(F.col(name)) for name in HISTORY_NUMERIC_COLUMNS
    }
    typed = raw_df.withColumnRenamed("timestamp", "timestamp_text").withColumns(
        numeric_exprs
    )
    return with_column_evaluated_once(
        typed, "timestamp", parse_history_time(F.col("timestamp_text"))
    )


def truncate_cloudiness(history: DataFrame) -> DataFrame:
    """Truncate ``cloudiness`` to an integer to match the summary jobs. Only manually merged history has fractions."""
    return history.withColumn("cloudiness", truncate_to_int(F.col("cloudiness")))


def has_city_and_timestamp() -> Column:
    """Return a predicate that is true when both ``city_name`` and ``timestamp`` are non-null."""
    return F.col("timestamp").isNotNull() & F.col("city_name").isNotNull()


def labelled(history: DataFrame) -> DataFrame:
    """Copy mean utilisation to ``label`` and drop rows with a null timestamp or label."""
    df = history.withColumn("label", F.col(MEAN_UTILISATION))
    return df.filter(F.col("timestamp").isNotNull() & F.col("label").isNotNull())


def weather_means(
    history: DataFrame, fallback: Mapping[str, float] = DRY_WEATHER_DEFAULTS
) -> DataFrame:
    """Return the non-null count, null count and mean (as ``fill_value``) of each weather variable.

    An all-null variable uses its ``fallback`` value, or null if it has none.
    """

    def summarise_column(name: str) -> Column:
        # Averaging identical values can introduce rounding error, which would make a constant column vary once imputed.
        mean = F.when(has_multiple_values(name), F.avg(name)).otherwise(F.max(name))
        return F.struct(
            F.lit(name).alias("variable"),
            F.count(name).alias("present_values"),
            (F.count("*") - F.count(name)).alias("missing_values"),
            F.coalesce(mean, F.lit(fallback.get(name)))
            .cast("double")
            .alias("fill_value"),
        )

    return history.agg(
        F.array(*map(summarise_column, WEATHER_COLUMNS)).alias("variables")
    ).select(F.inline("variables"))


def fill_values(
    history: DataFrame, fallback: Mapping[str, float] = DRY_WEATHER_DEFAULTS
) -> dict[str, float | None]:
    """Collect the four fill values from :func:`weather_means` into a dict keyed by variable.

    Raises ``ValueError`` if a variable has missing values but no fill value.
    """
    means = weather_means(history, fallback).collect()
    unfillable = [
        row.variable for row in means if row.fill_value is None and row.missing_values
    ]
    if unfillable:
        raise ValueError(
            f"cannot fill missing weather: the history has no value for {', '.join(unfillable)}"
        )
    return {row.variable: row.fill_value for row in means}


def impute_weather(df: DataFrame, values: Mapping[str, float | None]) -> DataFrame:
    """Fill nulls in the weather columns with ``values``, which can be the means or any other constants."""
    return df.withColumns(
        {
            name: F.coalesce(F.col(name).cast("double"), F.lit(values[name]))
            for name in values
        }
    )


def with_calendar_features(df: DataFrame, timezone: str | None = None) -> DataFrame:
    """Add ``hour_of_day``, ``day_of_week`` (Sunday is 1) and ``is_weekend``, in UTC or the given ``timezone``."""
    ts = F.from_utc_timestamp("timestamp", timezone) if timezone else F.col("timestamp")
    return df.withColumns(
        dict(
            zip(
                CALENDAR_COLUMNS,
                (hour_of_day(ts), day_of_week(ts), is_weekend(ts)),
                strict=True,
            )
        )
    )


def clean_history(history: DataFrame) -> DataFrame:
    """Build the training table: impute weather, drop rows with a null timestamp and add calendar features.

    Fill values come from the full history. ``label`` is never imputed, and rows with a null label are kept.
    """
    imputed = impute_weather(history, fill_values(history)).filter(
        F.col("timestamp").isNotNull()
    )
    return with_calendar_features(imputed).withColumn("label", F.col(MEAN_UTILISATION))


def with_shifted_label(
    history: DataFrame, output_col: str, offset_hours: int
) -> DataFrame:
    """Truncate timestamps to the hour and add the city's mean label ``offset_hours`` later as ``output_col``.

    Rows without a city or timestamp are dropped. The shift joins on city and hour, so a missing hour gives
    null and duplicate hours never cause fan-out.
    """
    valid_df = history.filter(has_city_and_timestamp()).withColumn(
        "label", F.col(MEAN_UTILISATION)
    )
    shifted_hour = hour_start("timestamp", -offset_hours).alias("timestamp")
    means = valid_df.groupBy("city_name", shifted_hour).agg(
        F.avg("label").alias(output_col)
    )
    return skew_join(
        valid_df.withColumn("timestamp", hour_start("timestamp")),
        means,
        CITY_HOUR_KEY,
        "left",
    )


def with_next_hour_label(history: DataFrame, horizon_hours: int = 1) -> DataFrame:
    """Add the forecast target ``next_label``, the city's mean utilisation ``horizon_hours`` later."""
    return with_shifted_label(history, "next_label", horizon_hours)


def history_quality(history: DataFrame) -> DataFrame:
    """Return data quality counts per city: missing values and unparseable, duplicate or conflicting timestamps."""
    null_count_cols = {f"missing_{name}": name for name in WEATHER_COLUMNS} | {
        "missing_label": MEAN_UTILISATION
    }
    has_timestamp = F.col("timestamp").isNotNull()
    return (
        history.groupBy(*CITY_HOUR_KEY)
        .agg(
            F.count("*").alias("rows"),
            has_multiple_values(MEAN_UTILISATION).alias("conflicting"),
            *(
                F.count_if(F.col(source).isNull()).alias(name)
                for name, source in null_count_cols.items()
            ),
        )
        .groupBy("city_name")
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum(F.when(has_timestamp, 0).otherwise(F.col("rows"))).alias(
                "unreadable_times"
            ),
            *(F.sum(name).alias(name) for name in null_count_cols),
            F.count_if(has_timestamp).alias("distinct_times"),
            F.count_if(has_timestamp & (F.col("rows") > 1)).alias("repeated_times"),
            F.count_if(has_timestamp & F.col("conflicting")).alias("conflicting_times"),
        )
    )


def history_gaps(history: DataFrame) -> DataFrame:
    """Return the ranges of missing hours between each city's first and last recorded hour."""
    hours = history.filter(has_city_and_timestamp()).select(
        "city_name", hour_start("timestamp").alias("hour")
    )
    return find_gaps(hours, ["city_name"], "hour", HOUR).select(
        "city_name",
        hour_start("gap_start", 1).alias("first_missing"),
        hour_start("gap_end", -1).alias("last_missing"),
        (period_index("gap_end", HOUR) - period_index("gap_start", HOUR) - 1).alias(
            "missing_hours"
        ),
    )


def deduplicate_city_hours(history: DataFrame, order_by: list[str]) -> DataFrame:
    """Keep the last row by ``order_by`` for each city and timestamp, dropping rows where either is null."""
    return latest(
        history.filter(has_city_and_timestamp()),
        CITY_HOUR_KEY,
        order_by,
        HISTORY_NUMERIC_COLUMNS,
    ).select(*HISTORY_COLUMNS)


def merge_history(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert ``incoming`` into ``stored``, replacing entire rows. Both must be unique on city and timestamp.

    ``change`` is set to ``inserted`` or ``updated`` for incoming rows. Other rows keep their stored value.
    """
    target = stored.select(
        *CITY_HOUR_KEY, F.struct(*HISTORY_NUMERIC_COLUMNS).alias("old"), "change"
    )
    source = incoming.select(
        *CITY_HOUR_KEY, F.struct(*HISTORY_NUMERIC_COLUMNS).alias("new")
    )
    change_type = (
        F.when(F.col("new").isNull(), F.col("change"))
        .when(F.col("old").isNull(), "inserted")
        .otherwise("updated")
    )
    return (
        target.join(source, CITY_HOUR_KEY, "full")
        .select(
            *CITY_HOUR_KEY,
            F.coalesce("new", "old").alias("winner"),
            change_type.alias("change"),
        )
        .select("timestamp", "city_name", "winner.*", "change")
    )


def add_missing_history(stored: DataFrame, older: DataFrame) -> DataFrame:
    """Append the ``older`` rows whose city and timestamp are not in ``stored``, with ``change`` set to ``kept``."""
    return stored.unionByName(
        older.join(stored, CITY_HOUR_KEY, "anti").withColumn("change", F.lit("kept"))
    )
