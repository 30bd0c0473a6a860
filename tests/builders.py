"""Test data builders. All cities, stations, URLs and documents are synthetic."""

import json
import math
import random
from collections.abc import Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow
import pyarrow.parquet
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dockpulse.columns import HISTORY_COLUMNS, MEAN_UTILISATION
from dockpulse.operators.decoding import (
    decode_listings,
    decode_observations,
    decode_readings,
)
from dockpulse.operators.history import cast_stored_history
from dockpulse.sources.tables import SCHEMAS

CSV_HEADER = ",".join(HISTORY_COLUMNS)
MONDAY = datetime(2024, 1, 8)


def at(clock: str, day: int = 0) -> datetime:
    """Return the UTC timestamp for time of day ``clock`` on ``MONDAY``, offset by ``day`` days."""
    return datetime.fromisoformat(f"{MONDAY:%Y-%m-%d} {clock}") + timedelta(days=day)


def listing(station_id: object, capacity: object = 10, **overrides: object) -> dict:
    return {
        "station_id": station_id,
        "name": "Quay",
        "lat": 1.5,
        "lon": 2.5,
        "capacity": capacity,
        **overrides,
    }


def reading(station_id: object, bikes: object, docks: object = 5) -> dict:
    return {
        "station_id": station_id,
        "num_bikes_available": bikes,
        "num_docks_available": docks,
    }


def stations_json(*stations: object, last_updated: object = 1704708000) -> str:
    return json.dumps(
        {"last_updated": last_updated, "ttl": 30, "data": {"stations": list(stations)}}
    )


def weather_json(
    city: object = "Alpha", temp: object = 290.5, **overrides: object
) -> str:
    payload = {
        "name": city,
        "main": {"temp": temp, "humidity": 60},
        "weather": [{"description": "overcast"}],
        "wind": {"speed": 3.5},
        "clouds": {"all": 75},
    }
    return json.dumps(payload | overrides)


def make_message(
    message_id: int,
    sent_at: datetime,
    payload: str | None,
    city: str = "Alpha",
    collector: int = 1,
) -> dict:
    return {
        "message_id": message_id,
        "collector_id": collector,
        "city_name": city,
        "topic": "any",
        "payload": None if payload is None else payload.encode(),
        "sent_at": sent_at,
    }


def make_response(
    response_id: int,
    feed: str,
    body: str | None,
    http_status: int | None = 200,
    clock: str = "10:05",
) -> dict:
    return {
        "response_id": response_id,
        "collector_id": 1,
        "city_name": "Alpha",
        "request_url": f"https://alpha.example/{feed}",
        "fetched_at": at(clock),
        "http_status": http_status,
        "body": body,
    }


def make_request(
    request_id: int, time: str | None = "2024-01-08 08:00:00", **overrides: str | None
) -> dict:
    default_weather = {
        "temperature": "285",
        "wind_speed": "3",
        "precipitation": "0",
        "cloudiness": "50",
    }
    metadata = {
        "request_id": request_id,
        "requested_at": at("07:00"),
        "city_name": "Alpha",
    }
    return metadata | {"timestamp_text": time} | default_weather | overrides


def hour(
    row_id: int,
    time: object,
    label: float | None,
    city: str | None = "Alpha",
    **weather: float | None,
) -> dict:
    default_weather = {"temperature": 285.0, "wind_speed": 3.0, "cloudiness": 50.0}
    timestamp_text = None if time is None else str(time)
    return (
        {
            "row_id": row_id,
            "timestamp_text": timestamp_text,
            "city_name": city,
            MEAN_UTILISATION: label,
        }
        | default_weather
        | weather
    )


def make_training_rows(
    city: str = "Alpha", hours: int = 1500, first_id: int = 0, amplitude: float = 10.0
) -> list[dict]:
    """Generate history rows whose label is a daily cosine of the given ``amplitude`` plus a linear temperature term and noise."""
    rng = random.Random(first_id)
    rows = []
    for index in range(hours):
        time = MONDAY + timedelta(hours=index)
        temperature = rng.uniform(275, 295)
        label = (
            40
            + amplitude * math.cos(time.hour * math.pi / 12)
            - 0.5 * (temperature - 285)
            + rng.gauss(0, 0.5)
        )
        rows.append(
            hour(
                first_id + index,
                time,
                label,
                city,
                temperature=temperature,
                wind_speed=rng.uniform(0, 9),
            )
        )
    return rows


def make_arrow_table(table_name: str, rows: Sequence[dict]) -> pyarrow.Table:
    return pyarrow.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    )


def write_rows(path: str | Path, table_name: str, rows: Sequence[dict]) -> None:
    """Write rows to a single Parquet file using the schema of ``table_name``."""
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pyarrow.parquet.write_table(make_arrow_table(table_name, rows), path)


def write_files(root: Path, contents_by_path: dict[str, str]) -> str:
    for path, text in contents_by_path.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(text.encode())
    return str(root)


def csv_text(*lines: str) -> str:
    return "\n".join([CSV_HEADER, *lines]) + "\n"


def table(spark: SparkSession, table_name: str, rows: Sequence[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def messages(spark: SparkSession, *rows: dict) -> DataFrame:
    return table(spark, "station_status_feed", rows)


def readings(spark: SparkSession, *rows: dict) -> DataFrame:
    return decode_readings(messages(spark, *rows))


def listings(spark: SparkSession, *rows: dict) -> DataFrame:
    return decode_listings(messages(spark, *rows))


def observations(spark: SparkSession, *rows: dict) -> DataFrame:
    return decode_observations(messages(spark, *rows))


def history(spark: SparkSession, rows: Sequence[dict]) -> DataFrame:
    return cast_stored_history(table(spark, "usage_history", rows))
