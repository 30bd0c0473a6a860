"""Score streams with a trained model."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from dockpulse.ml.forecasts import score_requests, forecast_from_weather
from dockpulse.ml.forest import UtilisationModel
from dockpulse.operators.decoding import decode_observations
from dockpulse.streaming.sinks import RunConfig, append_deduplicated


def start_predictions(
    model: UtilisationModel, requests: DataFrame, path: str, config: RunConfig
) -> StreamingQuery:
    """Append one row per distinct request, with its ``prediction`` or the ``bad_field`` that failed validation."""
    return append_deduplicated(
        requests,
        ["request_id"],
        "requested_at",
        path,
        config,
        lambda new_requests, _: score_requests(model, new_requests),
    )


def predict_from_weather(model: UtilisationModel, weather: DataFrame) -> DataFrame:
    """Predict next-hour utilisation for each weather message that has a city name."""
    return forecast_from_weather(model, decode_observations(weather))
