"""Test binned random forest training against MLlib, forcing the large-dataset path regardless of input size."""

import math
from statistics import fmean, pstdev

import pytest
from pyspark.ml.regression import RandomForestRegressor

from dockpulse.ml import features, forest
from dockpulse.ml.forest import ForestSettings, UtilisationModel
from tests.builders import at, history, hour
from tests.comparison import assert_rows, rows_of

_SMALL_FOREST = ForestSettings(num_trees=4, max_depth=2)


def _force_large_dataset_path(monkeypatch) -> None:
    monkeypatch.setattr(forest, "_SHORT_HISTORY_ROWS", 0)
    monkeypatch.setattr(
        RandomForestRegressor,
        "fit",
        lambda *_: pytest.fail("a row was cached for every tree"),
    )


def test_binned_forest_approximates_mllib_forest(
    spark, tmp_path, examples, monkeypatch
):
    def collect_predictions(model: UtilisationModel) -> dict[int, float]:
        return dict(
            model.predict(examples.rows).select("row_id", "prediction").collect()
        )

    settings = ForestSettings(max_depth=6)
    baseline = forest.train_forest(examples, settings)
    _force_large_dataset_path(monkeypatch)
    forest.train_forest(examples, settings).save(spark, str(tmp_path))
    binned = UtilisationModel.load(spark, str(tmp_path))

    labels, expected, actual = [row.label for row in examples.training.collect()], *map(
        collect_predictions, (baseline, binned)
    )
    assert math.sqrt(
        fmean((actual[key] - expected[key]) ** 2 for key in expected)
    ) < 0.08 * pstdev(labels)
    importances, baseline_importances = (
        list(model.forest.featureImportances) for model in (binned, baseline)
    )
    assert importances == pytest.approx(baseline_importances, abs=0.03)

    nodes = (
        spark.read.parquet(f"{tmp_path}/forest/data")
        .select("nodeData.id", "nodeData.rawCount")
        .collect()
    )
    assert min(node.rawCount for node in nodes) == settings.min_leaf_rows
    assert fmean(node.rawCount for node in nodes if node.id == 0) == pytest.approx(
        0.8 * len(labels), rel=0.02
    )
    assert (
        binned.forest.getNumTrees,
        max(tree.depth for tree in binned.forest.trees),
    ) == (100, 6)


def test_binned_training_is_independent_of_partitioning(examples, monkeypatch):
    _force_large_dataset_path(monkeypatch)
    original_model = forest.train_forest(examples, _SMALL_FOREST)
    repartitioned_model = forest.train_forest(
        features.Examples(examples.rows.repartition(3), examples.fills), _SMALL_FOREST
    )
    assert_rows(
        repartitioned_model.predict(examples.rows),
        rows_of(original_model.predict(examples.rows)),
    )


def test_constant_labels_produce_no_splits(spark, monkeypatch):
    _force_large_dataset_path(monkeypatch)
    constant_examples = features.build_same_hour_examples(
        history(spark, [hour(n, at(f"{n % 24:02}:00"), 0.1) for n in range(200)])
    )
    model = forest.train_forest(constant_examples, _SMALL_FOREST)
    assert model.forest.totalNumNodes == _SMALL_FOREST.num_trees
    assert model.predict(constant_examples.rows).first().prediction == pytest.approx(
        0.1
    )


def test_smaller_candidates_reuse_largest_forest_and_match_standalone_fit(
    examples, monkeypatch
):
    def grow_trees_spy(df, row_count, regressor):
        calls.append(
            (regressor.getNumTrees(), regressor.getMaxDepth(), regressor.getSeed())
        )
        return grow_trees(df, row_count, regressor)

    _force_large_dataset_path(monkeypatch)
    stump_settings = ForestSettings(2, 1)
    calls = []
    grow_trees = forest.grow_trees
    standalone_model = forest.train_forest(examples, stump_settings)
    monkeypatch.setattr(forest, "grow_trees", grow_trees_spy)
    derived_model, _, _ = forest.train_forests(
        examples, [stump_settings, _SMALL_FOREST, ForestSettings(2, 1, seed=7)]
    )
    assert sorted(calls) == [(2, 1, 7), (4, 2, 42)]
    assert_rows(
        derived_model.predict(examples.rows),
        rows_of(standalone_model.predict(examples.rows)),
    )
