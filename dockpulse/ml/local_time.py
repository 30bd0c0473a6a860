"""Derive each city's UTC offset from its weather reports, since ridership follows local time rather than UTC."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockpulse.functions.documents import parse_document
from dockpulse.functions.times import HOUR
from dockpulse.operators.decoding import payload_text
from dockpulse.operators.joins import lookup_join
from dockpulse.operators.reuse import materialise, with_column_evaluated_once
from dockpulse.operators.sequences import latest

_MAX_UTC_OFFSET_SECONDS = 18 * HOUR


def get_city_utc_offsets(weather_messages: DataFrame) -> DataFrame:
    """Return each city's ``utc_offset``, in seconds east of UTC, from its latest report with a valid offset."""
    reports = with_column_evaluated_once(
        weather_messages,
        "report",
        parse_document(payload_text(), "name string, timezone int"),
    )
    offsets = reports.selectExpr(
        "report.name AS city_name",
        "report.timezone AS utc_offset",
        "sent_at",
        "message_id",
    )
    valid_offsets = offsets.filter(
        F.col("city_name").isNotNull()
        & F.col("utc_offset").between(-_MAX_UTC_OFFSET_SECONDS, _MAX_UTC_OFFSET_SECONDS)
    )
    latest_offsets = latest(
        valid_offsets, ["city_name"], ["sent_at", "message_id"], ["utc_offset"]
    )
    return materialise(latest_offsets.select("city_name", "utc_offset"))


def to_local_time(df: DataFrame, zones: DataFrame | None) -> DataFrame:
    """Add each city's ``utc_offset`` (0 if unknown) and shift ``timestamp`` by it. No-op if ``zones`` is None."""
    if zones is None:
        return df
    with_offsets = lookup_join(df, zones, ["city_name"], "left").withColumn(
        "utc_offset", F.zeroifnull("utc_offset")
    )
    return with_offsets.withColumn(
        "timestamp",
        F.timestamp_seconds(F.unix_seconds("timestamp") + F.col("utc_offset")),
    )
