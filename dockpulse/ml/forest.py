"""Random forest that predicts hourly utilisation for any city from weather and calendar features."""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import accumulate

from pyspark.ml.feature import StandardScalerModel
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockpulse.columns import FEATURE_COLUMNS, WEATHER_COLUMNS
from dockpulse.ml.binned_trees import MAX_BINS, MAX_DEPTH, grow_trees
from dockpulse.ml.features import (
    SEED,
    TRAIN,
    VALIDATION,
    Examples,
    FillValues,
    assemble_features,
    fit_scaler,
    load_fill_values,
    save_fill_values,
    uniform_draw,
    with_features,
)
from dockpulse.ml.local_time import to_local_time
from dockpulse.operators.metrics import regression_metrics
from dockpulse.operators.reuse import materialise
from dockpulse.session import run_concurrently, create_local_dataframe
from dockpulse.storage import Location

# Every task sends statistics for every active node, so fewer, larger tasks are cheaper.
_ROWS_PER_TASK, _MIN_TASKS = 250_000, 8
# Up to this size, MLlib's own fit takes seconds. Above it, the compute and cache cost per (row, tree) dominates every job.
_SHORT_HISTORY_ROWS = 100_000
# Per-task limit. Spark's default of 256 saves a few passes but no time, and eight such tasks can exhaust a small heap.
_SPLIT_STATISTICS_MB = 64
# Must differ from the train/validation split seed, for which every training row hashes below 0.8.
_LAYOUT_SEED = SEED + 1

_SUCCESSORS, _PROMOTED = "successors", "_PROMOTED"


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters. Each split considers a third of the features, rounded up."""

    num_trees: int = 100
    max_depth: int = 10
    min_leaf_rows: int = 5
    max_bins: int = 32
    subsample: float = 0.8
    seed: int = SEED


STANDARD_FOREST = ForestSettings()
CANDIDATE_FORESTS = tuple(
    ForestSettings(num_trees, depth) for num_trees in (20, 100) for depth in (5, 10)
)


@dataclass(frozen=True)
class UtilisationModel:
    """Training artefacts needed for scoring: fill values, the scaler, the forest and optional time zones."""

    fills: FillValues
    scaler: StandardScalerModel
    forest: RandomForestRegressionModel
    zones: DataFrame | None = None

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add ``prediction`` to a batch or stream of rows with a ``timestamp`` and the weather columns.

        Null weather values are imputed for scoring but stay null in the output. ``timestamp`` must not be null.
        A model with ``zones`` also requires ``city_name``.
        """
        required_columns = ["timestamp", *WEATHER_COLUMNS] + (
            [] if self.zones is None else ["city_name"]
        )
        inputs = to_local_time(
            rows.select(F.struct("*").alias("row"), *required_columns), self.zones
        )
        scaled = self.scaler.transform(
            assemble_features(with_features(inputs, self.fills))
        )
        return self.forest.transform(scaled).select("row.*", "prediction")

    def for_typed_times(self) -> "UtilisationModel":
        """Return a copy that skips time zone conversion, since user-entered times are already in the training time zone."""
        return replace(self, zones=None)

    def feature_importance(self, spark: SparkSession) -> DataFrame:
        """Rank features by their share of the reduction in squared error, breaking ties by name."""
        importances = zip(
            FEATURE_COLUMNS,
            self.forest.featureImportances.toArray().tolist(),
            strict=True,
        )
        ranked = sorted(importances, key=lambda entry: (-entry[1], entry[0]))
        rows = [(*entry, rank) for rank, entry in enumerate(ranked, start=1)]
        return create_local_dataframe(
            spark, rows, "feature string, importance double, importance_rank int"
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new directory. Fill values are written last, so a partial save cannot be loaded."""
        stages = {"scaler": self.scaler, "forest": self.forest}
        run_concurrently(
            spark, lambda name: stages[name].save(f"{path}/{name}"), list(stages)
        )
        if self.zones is not None:
            self.zones.write.parquet(f"{path}/zones")
        save_fill_values(spark, self.fills, f"{path}/fill_values")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "UtilisationModel":
        """Load the latest promoted successor, falling back to the model that :meth:`save` wrote to ``path``."""
        successors = Location(spark, path) / _SUCCESSORS
        promoted = (
            name
            for name in reversed(successors.names())
            if (successors / name / _PROMOTED).exists()
        )
        path = next((str(successors / name) for name in promoted), path)
        fills = load_fill_values(spark, f"{path}/fill_values")
        classes = {"scaler": StandardScalerModel, "forest": RandomForestRegressionModel}
        zones = (
            spark.read.parquet(f"{path}/zones")
            if (Location(spark, path) / "zones").exists()
            else None
        )
        return cls(
            fills,
            *run_concurrently(
                spark, lambda name: classes[name].load(f"{path}/{name}"), list(classes)
            ),
            zones,
        )

    def save_as_successor(self, spark: SparkSession, path: str, promote: bool) -> None:
        """Save this model as a new version under the model at ``path``. If ``promote`` is set, make it the serving version.

        Promotion is a single empty marker file written last, so an interruption leaves the old model serving.
        """
        successors = Location(spark, path) / _SUCCESSORS
        version_dir = successors.make_own_folder(
            f"{max(map(int, successors.names()), default=0) + 1:06d}"
        )
        self.save(spark, str(version_dir))
        if promote:
            (version_dir / _PROMOTED).touch()


def _partition_training_rows(train_df: DataFrame) -> tuple[DataFrame, int]:
    """Repartition rows evenly, keeping adjacent hours of day together, and sort each partition by features.

    Trees subsample by row position, so a layout that depends only on the data makes training reproducible,
    even when a lost partition is recomputed. Similar rows visit the same nodes, so co-locating them avoids
    most of the cache misses that dominate at deep levels. Returns the DataFrame and its row count.
    """
    counts_by_hour = dict(train_df.groupBy("hour_of_day").count().collect())
    counts = [counts_by_hour.get(hour, 0) for hour in range(24)]
    *offsets, total = accumulate(counts, initial=0)
    if not total:
        raise ValueError(
            "no row is left to train on: training rows need a readable time and a label"
        )

    num_partitions = max(math.ceil(total / _ROWS_PER_TASK), _MIN_TASKS)
    hour = F.col("hour_of_day")
    relative_position = (
        F.lit(offsets)[hour]
        + F.lit(counts)[hour] * uniform_draw("row_id", _LAYOUT_SEED)
    ) / total
    partitioned = train_df.repartitionById(
        num_partitions, (relative_position * num_partitions).cast("int")
    )
    return (
        partitioned.sortWithinPartitions(
            "is_weekend", "hour_of_day", "precipitation", "temperature", "row_id"
        ),
        total,
    )


def _build_regressor(
    settings: ForestSettings, features_col: str
) -> RandomForestRegressor:
    return RandomForestRegressor(
        featuresCol=features_col,
        numTrees=settings.num_trees,
        maxDepth=settings.max_depth,
        minInstancesPerNode=settings.min_leaf_rows,
        maxBins=settings.max_bins,
        subsamplingRate=settings.subsample,
        featureSubsetStrategy="onethird",
        seed=settings.seed,
        maxMemoryInMB=_SPLIT_STATISTICS_MB,
        cacheNodeIds=True,
        checkpointInterval=10,
    )


def _find_covering_forests(
    candidates: Sequence[ForestSettings],
) -> dict[ForestSettings, ForestSettings]:
    """Map each candidate to the largest one that can be truncated to it, to avoid training it separately."""

    def covers(outer: ForestSettings, inner: ForestSettings) -> bool:
        num_trees = min(outer.num_trees, inner.num_trees)
        depth = min(outer.max_depth, inner.max_depth)
        return replace(outer, num_trees=num_trees, max_depth=depth) == inner

    largest_first = sorted(
        candidates,
        key=lambda settings: (settings.num_trees, settings.max_depth),
        reverse=True,
    )
    return {
        inner: next(outer for outer in largest_first if covers(outer, inner))
        for inner in candidates
    }


def train_forests(
    examples: Examples, candidates: Sequence[ForestSettings]
) -> list[UtilisationModel]:
    """Fit one model per candidate concurrently, using only the training split."""
    train_df, row_count = _partition_training_rows(
        with_features(to_local_time(examples.training, examples.zones), examples.fills)
    )
    assembled = materialise(assemble_features(train_df).select("features", "label"))
    scaler = fit_scaler(assembled)
    scaled = scaler.transform(assembled)

    def uses_binned_trees(settings: ForestSettings) -> bool:
        return (
            row_count > _SHORT_HISTORY_ROWS
            and settings.max_depth <= MAX_DEPTH
            and settings.max_bins <= MAX_BINS
        )

    covering_forests = _find_covering_forests(
        [settings for settings in candidates if uses_binned_trees(settings)]
    )
    ensembles = {
        cover: grow_trees(
            scaled, row_count, _build_regressor(cover, scaler.getOutputCol())
        )
        for cover in set(covering_forests.values())
    }

    def fit(settings: ForestSettings) -> UtilisationModel:
        regressor = _build_regressor(settings, scaler.getOutputCol())
        if uses_binned_trees(settings):
            forest = ensembles[covering_forests[settings]].as_model(
                scaled.sparkSession, regressor
            )
        else:
            forest = regressor.fit(scaled)
        return UtilisationModel(examples.fills, scaler, forest, examples.zones)

    return run_concurrently(scaled.sparkSession, fit, candidates)


def train_forest(
    examples: Examples, settings: ForestSettings = STANDARD_FOREST
) -> UtilisationModel:
    """Fit the scaler and the forest on the training split."""
    return train_forests(examples, [settings])[0]


def evaluate(scored: DataFrame) -> DataFrame:
    """Compute metrics per ``split``, including ``baseline_rmse``, the error of always predicting the mean training label."""
    metrics = materialise(regression_metrics(scored, ["split"]))
    bias = (
        F.col("mean_label")
        - metrics.filter(F.col("split") == TRAIN).select("mean_label").scalar()
    )
    baseline_rmse = F.sqrt(
        F.col("total_sum_of_squares") / F.col("row_count") + bias * bias
    )
    return metrics.withColumn("baseline_rmse", baseline_rmse).drop("mean_label")


def tune_forest(
    examples: Examples, candidates: Sequence[ForestSettings] = CANDIDATE_FORESTS
) -> tuple[UtilisationModel, DataFrame]:
    """Return the model with the lowest validation RMSE and a comparison table. Ties go to the earlier candidate."""
    models = train_forests(examples, candidates)
    scored = examples.rows
    prediction_columns = [str(index) for index in range(len(models))]
    for name, model in zip(prediction_columns, models, strict=True):
        scored = model.predict(scored).withColumnRenamed("prediction", name)
    by_candidate = scored.unpivot(
        ["split", "label"], prediction_columns, "candidate", "prediction"
    )
    metrics = regression_metrics(by_candidate, ["candidate", "split"])
    rmse = {(int(row.candidate), row.split): row.rmse for row in metrics.collect()}

    best_index = min(
        range(len(models)), key=lambda index: rmse.get((index, VALIDATION), math.inf)
    )
    comparison = [
        (
            settings.num_trees,
            settings.max_depth,
            rmse[index, TRAIN],
            rmse.get((index, VALIDATION)),
            index == best_index,
        )
        for index, settings in enumerate(candidates)
    ]
    schema = "num_trees int, max_depth int, train_rmse double, validation_rmse double, is_best boolean"
    return models[best_index], create_local_dataframe(
        examples.rows.sparkSession, comparison, schema
    )
