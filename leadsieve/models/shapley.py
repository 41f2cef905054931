"""Exact Shapley values for tree ensembles, marginalizing absent features by each branch's training cover.

This is the path-dependent TreeSHAP value of Lundberg et al., "Consistent Individualized Feature Attribution for Tree
Ensembles" (2018), computed leaf by leaf. A leaf's contribution is a product with one factor per feature on its path,
and the Shapley values of a product are integrals of polynomials, which Gauss-Legendre quadrature evaluates exactly.
"""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col

from leadsieve.columns import LEAD_ID
from leadsieve.functions.expressions import literal, project
from leadsieve.models.trees import VECTOR_COLUMN, Ensemble, TreeModel
from leadsieve.operators.long_form import slot_to_name
from leadsieve.runtime import new_scratch_dir

# Process leads in blocks of about this many path steps in total, so the arrays fit in the CPU cache.
STEPS_PER_BLOCK = 200_000


class _PathCondition(NamedTuple):
    """The bounds a decision path places on one feature, and the fraction of training leads that followed those splits."""

    above: float = -math.inf
    at_most: float = math.inf
    share: float = 1.0


class _Leaf(NamedTuple):
    """A leaf's contribution to the ensemble output, and its path conditions keyed by feature index."""

    output: float
    path: Mapping[int, _PathCondition]


def compute_tree_shapley_values(model: TreeModel, df: DataFrame) -> DataFrame:
    """Return one Shapley value per lead and feature. A lead's values plus ``base_value`` sum to its ``model_output``.

    The model output is the probability for a random forest and the logit for gradient-boosted trees.
    """
    spark = df.sparkSession
    leaf_outputs, conditions = _leaves_to_arrays(
        list(_extract_leaves(spark, model.ensemble))
    )
    base_value = float(leaf_outputs @ conditions[-1].prod(axis=0))
    # The broadcast size is bounded by the number and depth of the trees.
    explain_fn = _make_explainer_fn(
        spark.sparkContext.broadcast((leaf_outputs, conditions)),
        len(model.inputs.names),
    )
    features_df = model.inputs.apply(df).select(
        LEAD_ID, vector_to_array(col(VECTOR_COLUMN)).alias("inputs")
    )
    shapley_df = features_df.mapInArrow(
        explain_fn, f"{LEAD_ID} string, shares array<double>"
    )
    output_expr = f"aggregate(shares, {literal(base_value)}, (total, share) -> total + share) AS model_output"
    return project(
        shapley_df.selectExpr("*", output_expr).selectExpr(
            "*", "posexplode(shares) AS (slot, share)"
        ),
        LEAD_ID,
        term=slot_to_name(model.inputs.names),
        shapley_value="share",
        base_value=literal(base_value),
        model_output="model_output",
    )


def _extract_leaves(spark: SparkSession, ensemble: Ensemble) -> Iterator[_Leaf]:
    """Yield the leaves of all trees. MLlib only exposes tree nodes in the saved model, so it is written out first."""
    model_dir = new_scratch_dir(spark, "ensemble")
    ensemble.save(model_dir)
    nodes = {
        (row.treeID, row.nodeData.id): row.nodeData
        for row in spark.read.parquet(f"{model_dir}/data").collect()
    }
    is_boosted = isinstance(ensemble, GBTClassificationModel)
    weights = ensemble.treeWeights

    def get_cover(node: Row) -> float:
        return node.impurityStats[0] if is_boosted else sum(node.impurityStats)

    def get_leaf_output(tree_id: int, leaf: Row) -> float:
        # MLlib's GBT margin is half the logit.
        return (
            2 * weights[tree_id] * leaf.prediction
            if is_boosted
            else leaf.impurityStats[1] / get_cover(leaf) / len(weights)
        )

    def traverse(
        tree_id: int, node: Row, path: Mapping[int, _PathCondition]
    ) -> Iterator[_Leaf]:
        if node.leftChild < 0:
            yield _Leaf(get_leaf_output(tree_id, node), path)
            return
        feature_index = node.split.featureIndex
        threshold = node.split.leftCategoriesOrThreshold[0]
        condition = path.get(feature_index, _PathCondition())
        for child_id, bounds in (
            (node.leftChild, (condition.above, min(condition.at_most, threshold))),
            (node.rightChild, (max(condition.above, threshold), condition.at_most)),
        ):
            child = nodes[tree_id, child_id]
            yield from traverse(
                tree_id,
                child,
                {
                    **path,
                    feature_index: _PathCondition(
                        *bounds, condition.share * get_cover(child) / get_cover(node)
                    ),
                },
            )

    for tree_id in range(len(weights)):
        yield from traverse(tree_id, nodes[tree_id, 0], {})


def _leaves_to_arrays(leaves: Sequence[_Leaf]) -> tuple[np.ndarray, np.ndarray]:
    """Return the leaf outputs and the stacked (feature index, above, at_most, share) arrays, indexed by step and leaf.

    Shorter paths are padded with an always-true condition, which does not affect the result.
    """
    max_path_length = max(1, *(len(leaf.path) for leaf in leaves))
    conditions = np.full((len(leaves), max_path_length, 4), (0, *_PathCondition()))
    for leaf_index, leaf in enumerate(leaves):
        for step_index, (feature_index, condition) in enumerate(leaf.path.items()):
            conditions[leaf_index, step_index] = (feature_index, *condition)
    return np.array([leaf.output for leaf in leaves]), conditions.T.copy()


def _make_explainer_fn(
    broadcast_leaves: Broadcast, num_features: int
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Build the ``mapInArrow`` function. It is self-contained, so executors do not need this package installed."""

    def explain_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        leaf_outputs, (feature_indices, lower_bounds, upper_bounds, cover_ratios) = (
            broadcast_leaves.value
        )
        feature_indices = feature_indices.astype(int)
        points, weights = np.polynomial.legendre.leggauss(
            (len(feature_indices) + 1) // 2
        )

        def explain_block(features: np.ndarray) -> np.ndarray:
            values = features[:, feature_indices]
            deltas = ((values > lower_bounds) & (values <= upper_bounds)) - cover_ratios
            integrals = np.zeros_like(deltas)
            for point, weight in zip((points + 1) / 2, weights / 2, strict=True):
                factors = cover_ratios + deltas * point
                integrals += (
                    weight
                    * leaf_outputs
                    * factors.prod(axis=1, keepdims=True)
                    / factors
                )
            flat_indices = (
                feature_indices + num_features * np.arange(len(features))[:, None, None]
            )
            return np.bincount(
                flat_indices.ravel(),
                (deltas * integrals).ravel(),
                len(features) * num_features,
            )

        block_size = max(STEPS_PER_BLOCK // feature_indices.size, 1)
        for batch in (batch for batch in batches if batch.num_rows):
            features = batch.column(1).flatten().to_numpy().reshape(-1, num_features)
            shapley_values = np.concatenate(
                [
                    explain_block(features[start : start + block_size])
                    for start in range(0, len(features), block_size)
                ]
            )
            values_per_lead = pa.ListArray.from_arrays(
                np.arange(0, len(shapley_values) + 1, num_features, dtype=np.int32),
                shapley_values,
            )
            yield pa.record_batch(
                [batch.column(0), values_per_lead],
                names=[batch.schema.names[0], "shares"],
            )

    return explain_batches
