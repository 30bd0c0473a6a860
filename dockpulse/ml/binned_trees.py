"""Train a ``RandomForestRegressor``'s forest on a large history using histograms of binned features.

MLlib caches a sample count and a node ID for every (row, tree) pair, about 1.5 kB per row, and iterates over the pairs
one by one. Here a row is stored as one byte per feature plus its label, and each tree's subsample is regenerated from
its seed. At each level, tasks aggregate their rows by node and bin, and the partial histograms are shuffled by tree.
The result is a standard MLlib model.
"""

import json
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow
from pyarrow import RecordBatch
from pyspark import TaskContext
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession

from dockpulse.operators.reuse import materialise
from dockpulse.session import create_local_dataframe
from dockpulse.storage import working_folder

# Trees are dense arrays with a slot for every possible node, and a bin index must fit in one byte.
MAX_DEPTH, MAX_BINS = 12, 256

# The root is node 1, and node n has children 2n and 2n + 1. "sums" holds the count, label sum and sum of squared labels.
_NODE_DTYPE = np.dtype(
    [
        ("feature", np.int64),
        ("last_left_bin", np.uint8),
        ("gain", float),
        ("sums", float, 3),
    ]
)
# Matches the sample size MLlib uses to compute bin edges. The trees are still trained on all rows.
_BIN_SAMPLE_ROWS = 10_000
# Small enough for a chunk to fit in the CPU cache.
_CHUNK_ROWS = 12_000

_SAVED_NODE_SCHEMA = "treeID int, id int, sums array<double>, gain double, leftChild int, rightChild int, feature int, edge double"
_NODE_DATA_EXPR = """struct(
    id, sums[1] / sums[0] AS prediction, greatest(sums[2] / sums[0] - pow(sums[1] / sums[0], 2), 0) AS impurity,
    sums AS impurityStats, bigint(sums[0]) AS rawCount, gain, leftChild, rightChild,
    struct(
        feature AS featureIndex, if(feature < 0, array(), array(edge)) AS leftCategoriesOrThreshold, -1 AS numCategories
    ) AS split
) AS nodeData"""


@dataclass(frozen=True)
class _GrowthParams:
    """Tree training parameters. A tree's splits are independent of the number of trees and the maximum depth."""

    features: int
    bins: int
    min_leaf_rows: int
    subsample: float
    seed: int

    def candidates(self, tree_id: int, num_nodes: int) -> np.ndarray:
        """Sample a random third of the features as split candidates for each node."""
        draws = np.random.default_rng([self.seed, tree_id, 0]).random(
            (num_nodes, self.features)
        )
        return draws.argsort(axis=1)[:, : math.ceil(self.features / 3)]

    def sums(
        self,
        tree_id: int,
        nodes: np.ndarray,
        block_id: int,
        bins: np.ndarray,
        labels: np.ndarray,
    ) -> np.ndarray:
        """Aggregate label statistics over a tree's subsample of a block, by last-level node, candidate feature and bin."""
        rng = np.random.default_rng([self.seed, tree_id, block_id + 1])
        feature = nodes["feature"].copy()
        last_left_bin = nodes["last_left_bin"].copy()
        candidates = self.candidates(tree_id, len(nodes)).T.copy()
        sums = np.zeros((len(candidates), 3, len(nodes) * self.bins))
        for start in range(0, len(labels), _CHUNK_ROWS):
            chunk_size = min(_CHUNK_ROWS, len(labels) - start)
            # Poisson bootstrap: a Poisson-sized sample with replacement gives each row an independent Poisson count.
            row_indices = rng.integers(
                start, start + chunk_size, rng.poisson(self.subsample * chunk_size)
            )
            label = labels.take(row_indices)
            row_offsets = row_indices * self.features
            node_ids = np.ones_like(row_indices)
            for _ in range(len(nodes).bit_length() - 2):
                goes_right = bins.take(
                    row_offsets + feature.take(node_ids)
                ) > last_left_bin.take(node_ids)
                node_ids += node_ids
                node_ids += goes_right
            node_offsets = node_ids * self.bins
            terms = (np.ones_like(label), label, label * label)
            for candidate, histograms in zip(candidates, sums, strict=True):
                histogram_indices = node_offsets + bins.take(
                    row_offsets + candidate.take(node_ids)
                )
                for histogram, term in zip(histograms, terms, strict=True):
                    np.add.at(histogram, histogram_indices, term)
        return sums.reshape(-1, 3, len(nodes), self.bins)[
            :, :, len(nodes) // 2 :
        ].transpose(2, 1, 0, 3)

    def deepened(self, tree_id: int, nodes: np.ndarray, sums: np.ndarray) -> np.ndarray:
        """Return the tree with one more level, giving each active node the split that most reduces variance, if any."""
        node_ids = np.arange(len(nodes) // 2, len(nodes))
        cumulative = sums.reshape(len(node_ids), 3, -1, self.bins).cumsum(axis=-1)
        left, right = (
            side.reshape(len(node_ids), 3, -1)
            for side in (cumulative, cumulative[..., -1:] - cumulative)
        )
        left_mean, right_mean = (
            side[:, 1] / np.maximum(side[:, 0], 1) for side in (left, right)
        )
        left_fraction = left[:, 0] / np.maximum(left[:, 0] + right[:, 0], 1)
        has_min_rows = np.minimum(left[:, 0], right[:, 0]) >= self.min_leaf_rows
        is_valid_split = has_min_rows & ~np.isclose(
            left_mean, right_mean, rtol=1e-10, atol=0
        )
        gains = np.where(
            is_valid_split,
            left_fraction * (1 - left_fraction) * (left_mean - right_mean) ** 2,
            0,
        )

        is_active = (node_ids == 1) | (nodes["gain"][node_ids // 2] > 0)
        to_split = np.flatnonzero(is_active & (gains.max(axis=1) > 0))
        parents = node_ids[to_split]
        best = gains[to_split].argmax(axis=1)
        new_tree = np.concatenate([nodes, _make_leaves(len(nodes))])
        new_tree["feature"][parents] = self.candidates(tree_id, len(nodes))[
            parents, best // self.bins
        ]
        new_tree["last_left_bin"][parents] = best % self.bins
        new_tree["gain"][parents] = gains[to_split, best]
        new_tree["sums"][node_ids[is_active]] = left[is_active, :, -1]
        new_tree["sums"][2 * parents], new_tree["sums"][2 * parents + 1] = (
            left[to_split, :, best],
            right[to_split, :, best],
        )
        return new_tree


@dataclass(frozen=True)
class TreeEnsemble:
    """Trained trees. The first n, truncated to any depth, are identical to a forest trained with those smaller settings."""

    nodes: list[np.ndarray]
    edges: np.ndarray

    def as_model(
        self, spark: SparkSession, regressor: RandomForestRegressor
    ) -> RandomForestRegressionModel:
        """Convert to an MLlib model with ``regressor``'s tree count and depth.

        MLlib only accepts prebuilt trees in its persistence format, so they are written out and loaded back.
        """
        num_trees = regressor.getNumTrees()
        num_slots = 2 << regressor.getMaxDepth()
        edges = self.edges

        def serialise_trees(batches: Iterator[RecordBatch]) -> Iterator[RecordBatch]:
            for row in _rows(batches):
                yield _serialise_nodes(
                    row["tree"], np.frombuffer(row["nodes"], _NODE_DTYPE), edges
                )

        def build_metadata(
            class_name: str, uid: str, params: dict, **extra: int
        ) -> str:
            header = {
                "class": f"org.apache.spark.ml.regression.{class_name}",
                "timestamp": 0,
                "sparkVersion": spark.version,
            }
            return json.dumps(
                header | {"uid": uid, "paramMap": params, "defaultParamMap": {}} | extra
            )

        params = {
            param.name: value for param, value in regressor.extractParamMap().items()
        }
        sizes = {"numFeatures": len(edges), "numTrees": num_trees}
        forest_meta = build_metadata(
            "RandomForestRegressionModel", regressor.uid, params, **sizes
        )
        tree_meta = [
            (
                n,
                build_metadata(
                    "DecisionTreeRegressionModel", f"{regressor.uid}_{n}", {}
                ),
                1.0,
            )
            for n in range(num_trees)
        ]
        trees = [(n, self.nodes[n][:num_slots].tobytes()) for n in range(num_trees)]
        with working_folder(spark, "forest") as folder:
            create_local_dataframe(spark, [(forest_meta,)], "value string").write.text(
                f"{folder}/metadata"
            )
            tree_meta_df = create_local_dataframe(
                spark, tree_meta, "treeID int, metadata string, weights double"
            )
            tree_meta_df.write.parquet(f"{folder}/treesMetadata")
            nodes = create_local_dataframe(
                spark, trees, "tree int, nodes binary"
            ).mapInArrow(serialise_trees, _SAVED_NODE_SCHEMA)
            nodes.selectExpr("treeID", _NODE_DATA_EXPR).write.parquet(f"{folder}/data")
            return RandomForestRegressionModel.load(folder)


def grow_trees(
    rows: DataFrame, row_count: int, regressor: RandomForestRegressor
) -> TreeEnsemble:
    """Train ``regressor``'s trees. ``rows`` must have a deterministic order, and each partition must fit in task memory."""
    rows = rows.select(
        vector_to_array(rows[regressor.getFeaturesCol()]).alias("features"), "label"
    )
    num_bins = regressor.getMaxBins()
    seed = regressor.getSeed()
    sample = _to_feature_matrix(
        rows.sample(
            min(max(_BIN_SAMPLE_ROWS, num_bins * num_bins) / row_count, 1.0), seed
        ).toArrow()
    )
    edges = np.array([_compute_bin_edges(values, num_bins) for values in sample.T])

    def bin_partition(batches: Iterator[RecordBatch]) -> Iterator[RecordBatch]:
        if batches := list(batches):
            block = pyarrow.Table.from_batches(batches)
            bins = np.column_stack(
                [*map(np.searchsorted, edges, _to_feature_matrix(block).T)]
            ).astype(np.uint8)
            yield _to_single_row_batch(
                block=TaskContext.get().partitionId(),
                bins=bins,
                labels=block["label"].to_numpy(),
            )

    blocks = materialise(
        rows.mapInArrow(bin_partition, "block int, bins binary, labels binary")
    )
    params = _GrowthParams(
        len(edges),
        num_bins,
        regressor.getMinInstancesPerNode(),
        regressor.getSubsamplingRate(),
        seed % 2**64,
    )
    trees = [_make_leaves(2)] * regressor.getNumTrees()
    for _ in range(max(regressor.getMaxDepth(), 1)):
        trees = _add_level(blocks, trees, params)
    return TreeEnsemble(trees, edges)


def _add_level(
    blocks: DataFrame, trees: list[np.ndarray], params: _GrowthParams
) -> list[np.ndarray]:
    def compute_histograms(batches: Iterator[RecordBatch]) -> Iterator[RecordBatch]:
        for row in _rows(batches):
            bins = np.frombuffer(row["bins"], np.uint8)
            labels = np.frombuffer(row["labels"])
            for tree_id, nodes in enumerate(trees):
                sums = params.sums(tree_id, nodes, row["block"], bins, labels)
                nonzero_mask = sums != 0
                yield _to_single_row_batch(
                    tree=tree_id, filled=nonzero_mask, sums=sums[nonzero_mask]
                )

    def split_nodes(batches: Iterator[RecordBatch]) -> Iterator[RecordBatch]:
        sums = None
        for row in _rows(batches):
            tree_id = row["tree"]
            nonzero_mask = np.frombuffer(row["filled"], bool)
            sums = np.zeros(len(nonzero_mask)) if sums is None else sums
            sums[nonzero_mask] += np.frombuffer(row["sums"])
        yield _to_single_row_batch(
            tree=tree_id, nodes=params.deepened(tree_id, trees[tree_id], sums)
        )

    partial_histograms = blocks.mapInArrow(
        compute_histograms, "tree int, filled binary, sums binary"
    )
    by_tree = partial_histograms.repartitionById(
        min(len(trees), blocks.rdd.getNumPartitions()), "tree"
    ).groupBy("tree")
    new_trees = dict(
        by_tree.applyInArrow(split_nodes, "tree int, nodes binary").collect()
    )
    return [
        np.frombuffer(new_trees[tree_id], _NODE_DTYPE) for tree_id in range(len(trees))
    ]


def _make_leaves(count: int) -> np.ndarray:
    nodes = np.zeros(count, _NODE_DTYPE)
    nodes["last_left_bin"] = MAX_BINS - 1
    return nodes


def _compute_bin_edges(sample: np.ndarray, num_bins: int) -> np.ndarray:
    """Return ``num_bins`` upper edges, midway between values: one bin per value if possible, else approximate quantiles."""
    values, counts = np.unique(sample, return_counts=True)
    edges = values[:-1] / 2 + values[1:] / 2
    if len(values) > num_bins:
        cdf = counts.cumsum()[:-1] / len(sample)
        edges = np.unique(
            [
                edges[np.abs(cdf - step / num_bins).argmin()]
                for step in range(1, num_bins)
            ]
        )
    return np.pad(edges, (0, num_bins - len(edges)), constant_values=np.inf)


def _serialise_nodes(tree_id: int, nodes: np.ndarray, edges: np.ndarray) -> RecordBatch:
    node_ids = np.flatnonzero(nodes["sums"][:, 0])
    used_nodes = nodes[node_ids]
    is_internal = (used_nodes["gain"] > 0) & (2 * node_ids < len(nodes))
    left_child = np.searchsorted(node_ids, 2 * node_ids).astype(np.int32)
    return pyarrow.record_batch(
        {
            "treeID": np.full(len(used_nodes), tree_id, np.int32),
            "id": np.arange(len(used_nodes), dtype=np.int32),
            "sums": used_nodes["sums"].tolist(),
            "gain": np.where(is_internal, used_nodes["gain"], -1),
            "leftChild": np.where(is_internal, left_child, -1),
            "rightChild": np.where(is_internal, left_child + 1, -1),
            "feature": np.where(is_internal, used_nodes["feature"], -1).astype(
                np.int32
            ),
            "edge": edges[
                used_nodes["feature"],
                np.where(is_internal, used_nodes["last_left_bin"], 0),
            ],
        }
    )


def _to_feature_matrix(rows: pyarrow.Table) -> np.ndarray:
    return (
        rows["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(rows.num_rows, -1)
    )


def _to_single_row_batch(**values: int | np.ndarray) -> RecordBatch:
    columns = {
        name: np.int32([value]) if isinstance(value, int) else [value.tobytes()]
        for name, value in values.items()
    }
    return pyarrow.record_batch(columns)


def _rows(batches: Iterator[RecordBatch]) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())
