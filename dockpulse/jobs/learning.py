"""Train and evaluate the utilisation model, profile its data, and score prediction requests."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockpulse.functions.times import hour_start
from dockpulse.ml.city_models import CityModels
from dockpulse.ml.features import build_same_hour_examples
from dockpulse.ml.forecasts import holdout_start_time
from dockpulse.ml.forest import (
    STANDARD_FOREST,
    ForestSettings,
    UtilisationModel,
    evaluate,
    train_forest,
)
from dockpulse.ml.station_forecast import (
    StationForecast,
    fit_station_forecast,
    aggregate_station_hours,
)
from dockpulse.operators.history import impute_weather
from dockpulse.operators.metrics import (
    RUNNING_METRICS,
    prediction_errors,
    regression_metrics,
    running_metrics,
)
from dockpulse.operators.profiling import correlation_matrix, histogram, kernel_density
from dockpulse.operators.requests import parse_requests
from dockpulse.operators.reuse import materialise
from dockpulse.session import run_concurrently
from dockpulse.sources.tables import write_table


def train_model(
    history_df: DataFrame,
    model_path: str,
    settings: ForestSettings = STANDARD_FOREST,
    zones: DataFrame | None = None,
) -> tuple[UtilisationModel, DataFrame]:
    """Train on a random 80% split of a typed history and save the model to a new directory.

    Uses the cities' time ``zones`` if given, otherwise UTC. Returns the model and the rows of both splits with
    their predictions and errors.
    """
    examples = build_same_hour_examples(history_df, zones)
    model = train_forest(examples, settings)
    model.save(history_df.sparkSession, model_path)
    return model, prediction_errors(model.predict(examples.rows))


def compute_learning_curves(scored_df: DataFrame) -> DataFrame:
    """Compute the running RMSE, MAE and R2 of each split, in time order."""
    curves_df = running_metrics(scored_df, order=["timestamp", "row_id"], by=["split"])
    return curves_df.select(
        "row_id", "split", "position", "label", "prediction", *RUNNING_METRICS
    )


def predict_requests(
    model: UtilisationModel,
    requests_df: DataFrame,
    output_path: str,
    city_models: CityModels | None = None,
) -> DataFrame:
    """Score distinct valid requests, write them to ``predictions`` under ``output_path``, and return that table.

    Invalid requests go to ``invalid_requests`` alongside it, with ``bad_field`` naming the field that failed. With
    ``city_models``, a per-city model is used where available, and the ``model`` column is ``city`` or ``shared``.
    """
    parsed_df = parse_requests(requests_df.distinct())
    is_valid = F.col("bad_field").isNull()
    parsed_df.filter(~is_valid).write.parquet(f"{output_path}/invalid_requests")
    request_cols = ["request_id", "city_name", "timestamp"]
    predictions_df = model.for_typed_times().predict(parsed_df.filter(is_valid))
    if city_models is None:
        return write_table(
            predictions_df.select(*request_cols, "prediction"),
            f"{output_path}/predictions",
        )

    combined_df = city_models.predict(
        predictions_df.withColumnRenamed("prediction", "shared"), keep_unknown=True
    )
    model_type = (
        F.when(F.col("prediction").isNull(), "shared").otherwise("city").alias("model")
    )
    predictions_df = combined_df.select(
        *request_cols,
        model_type,
        F.coalesce("prediction", "shared").alias("prediction"),
    )
    return write_table(predictions_df, f"{output_path}/predictions")


def forecast_stations(
    readings_df: DataFrame, listings_df: DataFrame, output_path: str
) -> DataFrame:
    """Fit the station forecast model on the earliest 80% of hours and return its forecasts for the holdout set.

    Writes the ``model``, the ``forecasts``, and ``metrics`` for the labelled rows under ``output_path``.
    """
    spark = readings_df.sparkSession
    hourly_df = materialise(aggregate_station_hours(readings_df, listings_df))
    holdout_start = holdout_start_time(hourly_df)
    fit_station_forecast(
        hourly_df.filter(hour_start("timestamp", 1) < holdout_start)
    ).save(spark, f"{output_path}/model")
    scored_df = StationForecast.load(spark, f"{output_path}/model").predict(
        hourly_df.filter(F.col("timestamp") >= holdout_start)
    )
    forecasts_df = write_table(scored_df, f"{output_path}/forecasts")
    labelled_df = forecasts_df.withColumnRenamed("next_rate", "label").filter(
        F.col("label").isNotNull()
    )
    regression_metrics(labelled_df).write.parquet(f"{output_path}/metrics")
    return forecasts_df


def train_and_predict(
    history_df: DataFrame,
    requests_df: DataFrame,
    output_path: str,
    settings: ForestSettings = STANDARD_FOREST,
) -> DataFrame:
    """Run the end-to-end training job and return the predictions for ``requests_df``.

    Under ``output_path``, writes the ``model``, its ``metrics`` and ``running_metrics``, the ``histograms``,
    ``densities`` and ``correlations`` of the cleaned history, and the outputs of :func:`predict_requests`.
    """
    history_df = materialise(history_df)
    model, scored_df = train_model(history_df, f"{output_path}/model", settings)
    scored_df = materialise(
        scored_df.select("row_id", "timestamp", "split", "label", "prediction")
    )
    cleaned_df = impute_weather(history_df, model.fills).filter(
        F.col("timestamp").isNotNull()
    )
    reports = {
        "metrics": lambda: evaluate(scored_df),
        "running_metrics": lambda: compute_learning_curves(scored_df),
        "histograms": lambda: histogram(cleaned_df),
        "densities": lambda: kernel_density(cleaned_df),
        "correlations": lambda: correlation_matrix(cleaned_df),
    }
    run_concurrently(
        history_df.sparkSession,
        lambda name: reports[name]().write.parquet(f"{output_path}/{name}"),
        list(reports),
    )
    return predict_requests(model, requests_df, output_path)
