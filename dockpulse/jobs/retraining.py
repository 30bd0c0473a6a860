"""Retrain with newly streamed data and promote the candidate only if it outperforms the serving model."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockpulse.columns import CITY_HOUR_KEY, WEATHER_COLUMNS
from dockpulse.jobs.history_upkeep import TrainingHistory
from dockpulse.ml.features import TRAIN, Examples, with_content_ids
from dockpulse.ml.forecasts import holdout_start_time
from dockpulse.ml.forest import (
    STANDARD_FOREST,
    ForestSettings,
    UtilisationModel,
    train_forest,
)
from dockpulse.operators.history import fill_values, labelled
from dockpulse.operators.metrics import regression_metrics
from dockpulse.operators.reuse import materialise
from dockpulse.session import create_local_dataframe
from dockpulse.sources.tables import write_table
from dockpulse.storage import require_empty

_TRIAL_SCHEMA = (
    "city_name string, timestamp timestamp, label double, serving_prediction double, candidate_prediction double, "
    "promoted boolean"
)


def retrain_and_promote(
    history: TrainingHistory,
    daily_df: DataFrame,
    model_path: str,
    output_path: str,
    settings: ForestSettings = STANDARD_FOREST,
) -> DataFrame:
    """Upsert ``daily_df`` into the history, train a candidate model, and promote it if its RMSE is strictly lower.

    Both models are evaluated on the latest 20% of the hours inserted from daily files. The candidate is trained on
    all earlier data and saved under the serving model's ``model_path``, whether or not it is promoted. Both models'
    ``predictions`` and ``metrics`` are written under ``output_path``, and the predictions are returned with a
    ``promoted`` flag. If the training or holdout set is empty, returns no rows and keeps the serving model.
    """
    spark = daily_df.sparkSession
    require_empty(spark, output_path)
    serving_model = UtilisationModel.load(spark, model_path)
    history.merge_daily_rows(daily_df)

    labelled_df = labelled(with_content_ids(history.read()))
    labelled_df = materialise(
        labelled_df.select(
            "row_id", *CITY_HOUR_KEY, *WEATHER_COLUMNS, "label", "change"
        )
    )
    inserted_df = labelled_df.filter(F.col("change") == "inserted")
    is_before_holdout = F.col("timestamp") < holdout_start_time(inserted_df)
    train_df = labelled_df.filter(is_before_holdout).withColumn("split", F.lit(TRAIN))
    if train_df.isEmpty():
        return create_local_dataframe(spark, [], _TRIAL_SCHEMA)
    imputation_values = fill_values(
        train_df, fallback=dict.fromkeys(WEATHER_COLUMNS, 0.0)
    )
    candidate_model = train_forest(
        Examples(train_df, imputation_values, serving_model.zones), settings
    )

    models = {"serving": serving_model, "candidate": candidate_model}
    holdout_df = inserted_df.filter(~is_before_holdout)
    for name, model in models.items():
        holdout_df = model.predict(holdout_df).withColumnRenamed("prediction", name)
    holdout_df = write_table(
        holdout_df.select(*CITY_HOUR_KEY, "label", *models),
        f"{output_path}/predictions",
    )
    metrics_df = regression_metrics(
        holdout_df.unpivot("label", list(models), "model", "prediction"), ["model"]
    )
    rmse_by_model = dict(
        write_table(metrics_df, f"{output_path}/metrics")
        .select("model", "rmse")
        .collect()
    )

    should_promote = rmse_by_model["candidate"] < rmse_by_model["serving"]
    candidate_model.save_as_successor(spark, model_path, should_promote)
    comparison_df = holdout_df.withColumnsRenamed(
        {name: f"{name}_prediction" for name in models}
    )
    return comparison_df.withColumn("promoted", F.lit(should_promote))
