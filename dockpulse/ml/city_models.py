"""Per-city utilisation models: ridge regression on daily seasonality and weather.

A forest per city would need all of a city's rows in one task, or one Spark job per city. Ridge
regression needs only a Gram matrix, which can be aggregated across any number of tasks, so all cities
are fitted in a single job regardless of data skew.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockpulse.columns import WEATHER_COLUMNS
from dockpulse.ml.features import (
    TRAIN,
    Examples,
    FillValues,
    load_fill_values,
    save_fill_values,
    with_features,
)
from dockpulse.operators.joins import lookup_join

MIN_CITY_ROWS = 40

_RIDGE_PENALTIES = np.logspace(-2, 3, 16)

# Distance from the mean at which a weather effect starts to saturate, in kelvin, m/s, mm and percent.
_WEATHER_SCALES = {
    "temperature": 15.0,
    "wind_speed": 6.0,
    "precipitation": 2.0,
    "cloudiness": 80.0,
}


def _regression_terms(fills: FillValues) -> list[Column]:
    """Return the regression terms, intercept first. All are in [-1, 1], so they can share one penalty."""
    angle = F.col("hour_of_day") * (2 * math.pi / 24)
    is_weekend = F.col("is_weekend")
    harmonics = [
        trig_fn(angle * frequency) / frequency
        for frequency in (1, 2, 3)
        for trig_fn in (F.sin, F.cos)
    ]
    terms = [
        F.lit(1),
        *harmonics,
        is_weekend,
        *(is_weekend * harmonic for harmonic in harmonics[:4]),
        *(F.col("day_of_week") == day for day in range(1, 8)),
        *(
            F.tanh((F.col(name) - F.lit(fills[name])) / scale)
            for name, scale in _WEATHER_SCALES.items()
        ),
        # Precipitation is missing for dry hours, so after imputation they equal the fill value exactly.
        F.col("precipitation") != F.lit(fills["precipitation"]),
    ]
    return [term.cast("double") for term in terms]


@dataclass(frozen=True)
class CityModels:
    """A table of per-city ``coefficients`` and the fill values used to fit them."""

    coefficients: DataFrame
    fills: FillValues

    def predict(self, df: DataFrame, keep_unknown: bool = False) -> DataFrame:
        """Add ``prediction`` to rows with ``city_name``, ``timestamp`` and the weather columns.

        Rows for cities without a model are dropped, or get a null prediction if ``keep_unknown`` is set.
        """
        inputs = with_features(
            df.select(
                F.struct("*").alias("row"), "city_name", "timestamp", *WEATHER_COLUMNS
            ),
            self.fills,
        )
        prediction = sum(
            term * F.col("coefficients")[index]
            for index, term in enumerate(_regression_terms(self.fills))
        )
        joined = lookup_join(
            inputs,
            self.coefficients,
            ["city_name"],
            "left" if keep_unknown else "inner",
        )
        return joined.select("row.*", prediction.alias("prediction"))

    def save(self, path: str) -> None:
        """Save the models to a new directory, one row per city."""
        self.coefficients.write.parquet(f"{path}/coefficients")
        save_fill_values(
            self.coefficients.sparkSession, self.fills, f"{path}/fill_values"
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "CityModels":
        """Load the models written by :meth:`save`."""
        return cls(
            spark.read.parquet(f"{path}/coefficients"),
            load_fill_values(spark, f"{path}/fill_values"),
        )


def train_city_models(examples: Examples, min_rows: int = MIN_CITY_ROWS) -> CityModels:
    """Fit a model for each city with at least ``min_rows`` examples, using that city's training rows.

    Rows are range-partitioned evenly, so a large city is aggregated by many tasks and a small
    one by few.
    """

    def compute_gram_matrices(
        batches: Iterator[pd.DataFrame],
    ) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values = np.stack(batch["values"]) * batch[["is_training"]].to_numpy()
            city_matrices = (
                (city, values[indices])
                for city, indices in batch.groupby("city_name").indices.items()
            )
            yield pd.DataFrame(
                [
                    (city, len(matrix), (matrix.T @ matrix).ravel())
                    for city, matrix in city_matrices
                ]
            )

    with_city = examples.rows.where(F.col("city_name").isNotNull())
    by_city = with_city.repartitionByRange("city_name", "row_id").sortWithinPartitions(
        "city_name"
    )
    values = F.array(*_regression_terms(examples.fills), "label")
    training_count = F.col("products")[0]
    coefficients = (
        with_features(by_city, examples.fills)
        .select(
            "city_name",
            (F.col("split") == TRAIN).alias("is_training"),
            values.alias("values"),
        )
        .mapInPandas(
            compute_gram_matrices,
            "city_name string, rows bigint, products array<double>",
        )
        .groupBy("city_name")
        .agg(
            F.sum("rows").alias("rows"),
            vector_to_array(Summarizer.sum(array_to_vector(F.col("products")))).alias(
                "products"
            ),
        )
        .where((F.col("rows") >= min_rows) & (training_count > 0))
        .select("city_name", _solve_ridge(F.col("products")).alias("coefficients"))
    )
    return CityModels(coefficients, examples.fills)


def _solve_ridge(gram_col: Column) -> Column:
    """Compute ridge coefficients from the Gram matrix of (constant, terms, label), with an unpenalised intercept.

    Generalised cross-validation selects each city's penalty, so small cities are regularised more strongly.
    """

    def solve(flat_gram: np.ndarray) -> np.ndarray:
        gram = flat_gram.reshape(math.isqrt(flat_gram.size), -1)
        count = gram[0, 0]
        means = gram[0, 1:] / gram[0, 0]
        centred = gram[1:, 1:] - count * np.outer(means, means)
        eigenvalues, eigenvectors = np.linalg.eigh(centred[:-1, :-1])
        projected_xty = eigenvectors.T @ centred[:-1, -1]

        regularised = eigenvalues + _RIDGE_PENALTIES[:, None]
        solutions = projected_xty / regularised
        squared_errors = centred[-1, -1] - (
            solutions * (2 * projected_xty - eigenvalues * solutions)
        ).sum(axis=1)
        residual_dof = np.maximum(
            count - 1 - (eigenvalues / regularised).sum(axis=1), 1.0
        )
        slopes = eigenvectors @ solutions[np.argmin(squared_errors / residual_dof**2)]
        return np.concatenate([[means[-1] - means[:-1] @ slopes], slopes])

    @F.pandas_udf("array<double>")
    def solve_udf(gram_matrices: pd.Series) -> pd.Series:
        return gram_matrices.map(solve)

    return solve_udf(gram_col)
