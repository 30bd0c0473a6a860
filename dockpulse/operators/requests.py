"""Parsing and validation of user-entered prediction requests."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockpulse.columns import WEATHER_COLUMNS
from dockpulse.functions.numbers import parse_decimal
from dockpulse.functions.times import parse_plain_time


def parse_requests(requests: DataFrame, strict: bool = False) -> DataFrame:
    """Parse a batch or stream of requests, recording the name of the first invalid field in ``bad_field``.

    An invalid request keeps its valid fields and fails the job only if ``strict`` is set. Value ranges and the
    city are not validated.
    """
    parsed = {name: parse_decimal(F.col(name)) for name in WEATHER_COLUMNS}
    parsed["timestamp"] = parse_plain_time(F.col("timestamp_text"))
    bad_field = F.coalesce(*(F.when(F.col(name).isNull(), name) for name in parsed))
    if strict:
        bad_field = F.when(
            bad_field.isNotNull(),
            F.raise_error(F.concat(F.lit("unusable "), bad_field)),
        ).cast("string")
    return (
        requests.withColumns(parsed)
        .withColumn("bad_field", bad_field)
        .drop("timestamp_text")
    )
