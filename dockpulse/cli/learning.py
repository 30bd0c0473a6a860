"""Commands for training the utilisation model and running inference."""

from argparse import ArgumentParser, Namespace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockpulse.cli.options import (
    DAILY_HISTORY_OPTION,
    MODEL_OPTION,
    Commands,
    message_options,
    create_message_source,
    optional_arg,
    required_arg,
)
from dockpulse.columns import WEATHER_COLUMNS
from dockpulse.feeds import INFO_FEED, STATUS_FEED
from dockpulse.jobs import learning, operations, retraining
from dockpulse.jobs.history_upkeep import TrainingHistory
from dockpulse.ml.advice import DEFAULT_SERVICE_LEVEL, ServiceLevel, recommend_moves
from dockpulse.ml.city_models import CityModels, train_city_models
from dockpulse.ml.features import build_same_hour_examples, with_content_ids
from dockpulse.ml.forest import (
    STANDARD_FOREST,
    ForestSettings,
    UtilisationModel,
    tune_forest,
)
from dockpulse.ml.local_time import get_city_utc_offsets
from dockpulse.operators.decoding import decode_readings
from dockpulse.operators.history import cast_stored_history
from dockpulse.operators.requests import parse_requests
from dockpulse.operators.stations import distinct_listings
from dockpulse.sources.history_csv import read_daily_history, read_history
from dockpulse.sources.tables import read_with_schema, write_table

COMMANDS = Commands()

_REQUESTS_OPTION = required_arg("--requests", "Parquet table of prediction requests")
_OUTPUT_MODEL_OPTION = required_arg("--model", "new folder for the model")

_HISTORY_READERS = {
    "csv": lambda spark, path: with_content_ids(read_history(spark, path)),
    "daily": lambda spark, path: with_content_ids(read_daily_history(spark, path)),
    "merged": lambda spark, path: with_content_ids(TrainingHistory(spark, path).read()),
    "parquet": lambda spark, path: cast_stored_history(
        read_with_schema(spark, path, "usage_history")
    ),
}


def _add_history_options(parser: ArgumentParser) -> None:
    parser.add_argument("--history", required=True, help="the history to learn from")
    parser.add_argument(
        "--format",
        choices=_HISTORY_READERS,
        default="csv",
        help="a CSV file (the default), daily CSV folders, the output of merge-history, or a usage_history table",
    )


def _add_training_options(parser: ArgumentParser) -> None:
    _add_history_options(parser)
    _add_forest_options(parser)


def _add_forest_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--trees", type=int, default=STANDARD_FOREST.num_trees, help="number of trees"
    )
    parser.add_argument(
        "--depth",
        type=int,
        default=STANDARD_FOREST.max_depth,
        help="greatest depth of a tree",
    )


def _load_history(spark: SparkSession, options: Namespace) -> DataFrame:
    return _HISTORY_READERS[options.format](spark, options.history)


@COMMANDS.taking(
    _add_training_options,
    _OUTPUT_MODEL_OPTION,
    optional_arg(
        "--scored", "new Parquet table for the predictions and errors on both splits"
    ),
    optional_arg(
        "--zones-from",
        "Parquet table of weather messages; the calendar then follows each city's wall clock",
    ),
)
def train(spark: SparkSession, options: Namespace) -> None:
    """Train the utilisation random forest and save it with its imputation and scaling parameters."""
    settings = ForestSettings(options.trees, options.depth)
    utc_offsets = (
        get_city_utc_offsets(
            read_with_schema(spark, options.zones_from, "weather_feed")
        )
        if options.zones_from
        else None
    )
    _, scored = learning.train_model(
        _load_history(spark, options), options.model, settings, utc_offsets
    )
    if options.scored:
        scored.write.parquet(options.scored)


@COMMANDS.taking(_add_history_options, _OUTPUT_MODEL_OPTION)
def tune(spark: SparkSession, options: Namespace) -> None:
    """Train four random forest configurations, print their error metrics and save the best model."""
    best_model, metrics = tune_forest(
        build_same_hour_examples(_load_history(spark, options))
    )
    best_model.save(spark, options.model)
    metrics.show()


@COMMANDS.taking(
    _add_history_options, required_arg("--models", "new folder for the models")
)
def train_cities(spark: SparkSession, options: Namespace) -> None:
    """Train and save a regression model for every city with enough history."""
    train_city_models(build_same_hour_examples(_load_history(spark, options))).save(
        options.models
    )


@COMMANDS.taking(
    MODEL_OPTION,
    DAILY_HISTORY_OPTION,
    required_arg(
        "--table", "the output of merge-history, into which the daily files are merged"
    ),
    required_arg("--output", "new folder for both models' predictions and metrics"),
    _add_forest_options,
)
def retrain(spark: SparkSession, options: Namespace) -> None:
    """Retrain with the new daily files and promote the new model if it performs better on the most recent hours."""
    history = TrainingHistory(spark, options.table)
    daily_rows = read_daily_history(spark, options.history)
    settings = ForestSettings(options.trees, options.depth)
    evaluation = retraining.retrain_and_promote(
        history, daily_rows, options.model, options.output, settings
    )
    print(
        "kept the serving model"
        if evaluation.filter("promoted").isEmpty()
        else "promoted the new model"
    )


@COMMANDS.taking(
    message_options,
    required_arg("--output", "new folder for the model, forecasts and metrics"),
)
def forecast_stations(spark: SparkSession, options: Namespace) -> None:
    """Forecast the next hour for each station and evaluate on the most recent hours."""
    source = create_message_source(spark, options)
    readings = decode_readings(source.read(STATUS_FEED))
    listings = distinct_listings(source.read(INFO_FEED))
    learning.forecast_stations(readings, listings, options.output)


@COMMANDS.taking(
    MODEL_OPTION,
    optional_arg(
        "--models", "folder of city models, which then answer for their own cities"
    ),
    _REQUESTS_OPTION,
    required_arg("--output", "new folder for predictions and invalid_requests"),
)
def predict(spark: SparkSession, options: Namespace) -> None:
    """Score a table of prediction requests with a saved model."""
    requests = read_with_schema(spark, options.requests, "prediction_requests")
    city_models = CityModels.load(spark, options.models) if options.models else None
    learning.predict_requests(
        UtilisationModel.load(spark, options.model),
        requests,
        options.output,
        city_models,
    )


@COMMANDS.taking(
    _add_training_options,
    _REQUESTS_OPTION,
    required_arg("--output", "new folder for the model, reports and answers"),
)
def learn(spark: SparkSession, options: Namespace) -> None:
    """Train and evaluate the random forest, profile the history and score prediction requests."""
    requests = read_with_schema(spark, options.requests, "prediction_requests")
    settings = ForestSettings(options.trees, options.depth)
    learning.train_and_predict(
        _load_history(spark, options), requests, options.output, settings
    )


@COMMANDS.taking(
    MODEL_OPTION,
    required_arg(
        "--time",
        "yyyy-MM-dd HH:mm:ss in UTC, or local if the model has time zones",
        dest="timestamp_text",
    ),
    required_arg("--temperature", "in kelvin"),
    required_arg("--wind-speed", "in m/s"),
    required_arg("--precipitation", "in mm"),
    required_arg("--cloudiness", "in percent"),
)
def ask(spark: SparkSession, options: Namespace) -> None:
    """Print a saved model's prediction for the given time and weather conditions."""
    request = spark.range(1).withColumns(
        {
            name: F.lit(getattr(options, name))
            for name in ("timestamp_text", *WEATHER_COLUMNS)
        }
    )
    model = UtilisationModel.load(spark, options.model).for_typed_times()
    result = model.predict(parse_requests(request, strict=True)).first()
    print(
        f"predicted utilisation at {options.timestamp_text}: {result.prediction:.2f}%"
    )


@COMMANDS.taking(
    MODEL_OPTION,
    message_options,
    required_arg("--output", "new folder for stations and moves"),
    optional_arg(
        "--lowest",
        "fill in percent below which to deliver",
        type=float,
        default=DEFAULT_SERVICE_LEVEL.lowest_rate,
    ),
    optional_arg(
        "--highest",
        "fill in percent above which to collect",
        type=float,
        default=DEFAULT_SERVICE_LEVEL.highest_rate,
    ),
)
def advise(spark: SparkSession, options: Namespace) -> None:
    """Identify stations that need bikes delivered or collected, and recommend rebalancing moves."""
    model = UtilisationModel.load(spark, options.model)
    service_level = ServiceLevel(options.lowest, options.highest)
    station_actions = operations.recommend_station_actions(
        model, create_message_source(spark, options), service_level
    )
    recommend_moves(
        write_table(station_actions, f"{options.output}/stations")
    ).write.parquet(f"{options.output}/moves")


@COMMANDS.taking(
    MODEL_OPTION, message_options, required_arg("--output", "new Parquet table")
)
def check_model(spark: SparkSession, options: Namespace) -> None:
    """Write a saved model's prediction error for each city and hour in the feeds."""
    model = UtilisationModel.load(spark, options.model)
    operations.compute_model_errors(
        model, create_message_source(spark, options)
    ).write.parquet(options.output)
