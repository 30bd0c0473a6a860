"""Build training examples from a typed history: train/validation split, feature assembly and scaling."""

from dataclasses import dataclass

from pyspark.ml.feature import StandardScaler, StandardScalerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockpulse.columns import FEATURE_COLUMNS, HISTORY_COLUMNS, WEATHER_COLUMNS
from dockpulse.operators.history import (
    with_calendar_features,
    fill_values,
    impute_weather,
    labelled,
)

SEED = 42
TRAIN, VALIDATION = "train", "validation"

FillValues = dict[str, float | None]


@dataclass(frozen=True)
class Examples:
    """Labelled rows with a ``split`` column, and the fill values used to impute missing weather.

    If ``zones`` is set (see :mod:`dockpulse.ml.local_time`), a forest's calendar features use local time instead of UTC.
    """

    rows: DataFrame
    fills: FillValues
    zones: DataFrame | None = None

    @property
    def training(self) -> DataFrame:
        return self.rows.filter(F.col("split") == TRAIN)

    @property
    def validation(self) -> DataFrame:
        return self.rows.filter(F.col("split") == VALIDATION)


def uniform_draw(key: str, seed: int) -> Column:
    """Hash the row's ``key`` and the ``seed`` to a deterministic pseudo-random number in [0, 1)."""
    digest = F.md5(F.concat_ws("|", F.lit(seed), key))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / 2**32


def split_train_validation(
    df: DataFrame, key: str = "row_id", train_fraction: float = 0.8, seed: int = SEED
) -> DataFrame:
    """Add ``split``: ``train`` with probability ``train_fraction``, otherwise ``validation``.

    The assignment is independent of row order, file layout and task retries, and a row stays in the same split
    as the table grows.
    """
    return df.withColumn(
        "split",
        F.when(uniform_draw(key, seed) < train_fraction, TRAIN).otherwise(VALIDATION),
    )


def with_content_ids(history: DataFrame) -> DataFrame:
    """Add a content hash as ``row_id`` to a history without IDs. Duplicate rows then fall in the same split."""
    return history.withColumn("row_id", F.xxhash64(*HISTORY_COLUMNS))


def build_same_hour_examples(
    history: DataFrame, zones: DataFrame | None = None
) -> Examples:
    """Build randomly split examples that pair each hour's weather with the same hour's utilisation."""
    df = labelled(history).select(
        "row_id", "timestamp", "city_name", *WEATHER_COLUMNS, "label"
    )
    return Examples(split_train_validation(df), fill_values(history), zones)


def with_features(df: DataFrame, fills: FillValues) -> DataFrame:
    """Build the seven feature columns by imputing missing weather and deriving calendar features from ``timestamp``."""
    return with_calendar_features(impute_weather(df, fills))


def assemble_features(df: DataFrame) -> DataFrame:
    """Add ``features``, the vector of the four weather and three calendar columns in that order."""
    return VectorAssembler(inputCols=FEATURE_COLUMNS, outputCol="features").transform(
        df
    )


def fit_scaler(assembled: DataFrame) -> StandardScalerModel:
    """Fit a scaler that divides by the sample standard deviation, without centring. Constant features become 0."""
    return StandardScaler(
        inputCol="features", outputCol="scaled_features", withMean=False
    ).fit(assembled)


def scale_features(df: DataFrame, scaler: StandardScalerModel) -> DataFrame:
    """Add the ``scaled_features`` vector and replace the seven feature columns with their scaled values."""
    scaled_values = vector_to_array(F.col("scaled_features"))
    scaled = scaler.transform(assemble_features(df))
    return scaled.withColumns(
        {name: scaled_values[index] for index, name in enumerate(FEATURE_COLUMNS)}
    )


def save_fill_values(spark: SparkSession, fills: FillValues, path: str) -> None:
    """Save fill values as a single-row Parquet table."""
    columns = (F.lit(value).cast("double").alias(name) for name, value in fills.items())
    spark.range(0, 1, numPartitions=1).select(*columns).write.parquet(path)


def load_fill_values(spark: SparkSession, path: str) -> FillValues:
    """Load the fill values written by :func:`save_fill_values`."""
    return spark.read.parquet(path).first().asDict()
