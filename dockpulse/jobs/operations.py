"""Apply a trained model to feed data to recommend station actions and monitor model accuracy."""

from pyspark.sql import DataFrame

from dockpulse.feeds import INFO_FEED, STATUS_FEED, WEATHER_FEED
from dockpulse.jobs.backfill import BackfillConfig, summarise_messages
from dockpulse.ml.advice import (
    DEFAULT_SERVICE_LEVEL,
    ServiceLevel,
    build_station_recommendations,
)
from dockpulse.ml.forecasts import compute_summary_errors
from dockpulse.ml.forest import UtilisationModel
from dockpulse.operators.decoding import decode_observations, decode_readings
from dockpulse.operators.stations import latest_station_state, distinct_listings
from dockpulse.sources.topics import MessageSource


def recommend_station_actions(
    model: UtilisationModel,
    source: MessageSource,
    service_level: ServiceLevel = DEFAULT_SERVICE_LEVEL,
) -> DataFrame:
    """Recommend an action for each station ahead of the next hour, using the latest messages of the three feeds."""
    stations_df = latest_station_state(
        decode_readings(source.read(STATUS_FEED)),
        distinct_listings(source.read(INFO_FEED)),
    )
    return build_station_recommendations(
        model,
        stations_df,
        decode_observations(source.read(WEATHER_FEED)),
        service_level,
    )


def compute_model_errors(model: UtilisationModel, source: MessageSource) -> DataFrame:
    """Compute the prediction error per city and hour, using each hour's latest weather observation."""
    return compute_summary_errors(
        model, summarise_messages(source, BackfillConfig(weather="latest"))
    )
