"""Vectorized batch scoring for large ensembles of shallow trees.

MLlib traverses every tree for every lead, and searches a sparse vector at each node. Here each distinct split is
evaluated once per batch, so a node costs only a few operations on one byte per lead. The UDF is self-contained, so
executors do not need this package installed.
"""

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import (
    GBTClassificationModel,
    RandomForestClassificationModel,
)
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, col, unwrap_udt

from leadsieve.functions.expressions import project
from leadsieve.sources import files

Ensemble = RandomForestClassificationModel | GBTClassificationModel

# With fewer trees, the cost of loading their nodes outweighs the speedup. Batch scoring visits every node, so
# row-by-row traversal is faster for larger trees.
FEWEST_TREES = 200
MAX_NODES_PER_TREE = 127


def should_use_batch_scoring(ensemble: Ensemble) -> bool:
    """Return whether :func:`probability` is expected to be faster than the ensemble's own ``transform``."""
    num_trees = len(ensemble.treeWeights)
    return (
        num_trees >= FEWEST_TREES
        and ensemble.totalNumNodes <= num_trees * MAX_NODES_PER_TREE
    )


def probability(spark: SparkSession, ensemble: Ensemble, vector: str) -> Column:
    """Return the predicted probability of label 1 for a feature vector column. All splits must be continuous."""
    is_boosted = isinstance(ensemble, GBTClassificationModel)
    splits, trees = _ensemble_to_arrays(spark, ensemble)

    def evaluate_splits(vectors: pa.StructArray) -> np.ndarray:
        """Return a (split, row) matrix with 1 where the row goes right. Dense vectors have null ``indices``."""
        indices = vectors.field("indices")
        values = vectors.field("values")
        flat_values = values.flatten().to_numpy()
        lengths = values.value_lengths().to_numpy()
        row_idx = np.repeat(np.arange(len(lengths)), lengths)
        feature_idx = (
            np.arange(len(flat_values)) - (np.cumsum(lengths) - lengths)[row_idx]
        )
        feature_idx[np.array(indices.is_valid())[row_idx]] = (
            indices.flatten().to_numpy()
        )
        sort_order = np.argsort(feature_idx)
        goes_right = np.empty((len(splits), len(indices)), np.uint8)
        for feature in np.unique(splits[:, 0]).astype(feature_idx.dtype):
            positions = sort_order[
                slice(
                    *(
                        feature_idx.searchsorted(feature, side, sort_order)
                        for side in ("left", "right")
                    )
                )
            ]
            feature_values = np.zeros(len(indices))
            split_mask = splits[:, 0] == feature
            feature_values[row_idx[positions]] = flat_values[positions]
            goes_right[split_mask] = ~(feature_values <= splits[split_mask, 1:])
        return goes_right

    def find_leaves(
        nodes: list, goes_right: np.ndarray, node_ids: np.ndarray, node: int = 0
    ) -> np.ndarray:
        split, left, right = nodes[node]
        if left < 0:
            return node_ids[node : node + 1]
        left_leaves = find_leaves(nodes, goes_right, node_ids, left)
        return left_leaves + goes_right[split] * (
            find_leaves(nodes, goes_right, node_ids, right) - left_leaves
        )

    def predict_probability(vectors: pa.Array) -> pa.Array:
        goes_right = evaluate_splits(vectors)
        raw_scores = np.zeros(len(vectors))
        for nodes, outputs in trees:
            node_ids = np.arange(len(nodes), dtype=np.min_scalar_type(len(nodes)))
            raw_scores += outputs.take(
                find_leaves(nodes.tolist(), goes_right, node_ids)
            )
        return pa.array(
            1 / (1 + np.exp(-2 * raw_scores)) if is_boosted else raw_scores / len(trees)
        )

    return arrow_udf(predict_probability, "double")(unwrap_udt(col(vector)))


def _ensemble_to_arrays(
    spark: SparkSession, ensemble: Ensemble
) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """Return the distinct (feature index, threshold) splits, and each tree's nodes and weighted outputs.

    A node is (split, left child, right child). MLlib only exposes tree nodes in its saved model format.
    """
    positive_rate_sql = "coalesce(try_divide(impurityStats[1], impurityStats[0] + impurityStats[1]), 0D)"
    with files.temporary_folder(spark, "nodes") as folder:
        ensemble.save(f"{folder}/ensemble")
        node_table = project(
            spark.read.parquet(f"{folder}/ensemble/data").select(
                "treeID", "nodeData.*"
            ),
            "treeID",
            "id",
            "leftChild",
            "rightChild",
            input="split.featureIndex",
            threshold="coalesce(get(split.leftCategoriesOrThreshold, 0), 0D)",
            output=(
                "prediction"
                if isinstance(ensemble, GBTClassificationModel)
                else positive_rate_sql
            ),
        ).toArrow()
    sorted_nodes = node_table.sort_by([("treeID", "ascending"), ("id", "ascending")])
    tree_ids, node_ids, left, right, *split_columns, outputs = (
        column.to_numpy() for column in sorted_nodes.columns
    )
    splits, split_idx = np.unique(
        np.column_stack(split_columns), axis=0, return_inverse=True
    )
    root_offsets = np.flatnonzero(node_ids == 0)[1:]
    weighted_outputs = outputs * np.array(ensemble.treeWeights)[tree_ids]
    return splits, list(
        zip(
            np.split(np.column_stack([split_idx, left, right]), root_offsets),
            np.split(weighted_outputs, root_offsets),
        )
    )
