"""Histogram-based gradient boosting in about one pass over the leads per tree.

MLlib makes one pass per level of every tree, and each pass visits every one-hot indicator of every lead. Here a
categorical feature is a single column of codes, and consecutive trees are staggered: each pass adds one level to every
growing tree, using the residuals of all finished trees. A tree's upper splits are therefore chosen a few iterations
early, which has little effect at a small learning rate, while its last splits and leaves are fitted after all
preceding trees.

Training data stays in its partitions, and tasks return only histograms by node and bin. The loss, binning, gains and
tree weights match MLlib, and the result is an MLlib model. Task closures are self-contained, so executors do not need
this package installed.
"""

import json
import math
import uuid
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, islice

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, unwrap_udt

from leadsieve.columns import LABEL
from leadsieve.sources import files
from leadsieve.sources.tables import create_local_table

# As in MLlib, numeric features are discretized into at most MAX_BINS bins, at the quantiles of a sample of about
# QUANTILE_SAMPLE_SIZE leads.
MAX_BINS = 32
QUANTILE_SAMPLE_SIZE = 10_000

# Smaller gains are treated as rounding error.
MIN_SPLIT_GAIN = 1e-10

# Every Nth time the margins are cached, they are also checkpointed to shared storage to truncate their lineage.
CACHES_PER_CHECKPOINT = 10

# Columns with at most this many bin combinations share a joint histogram, which takes one addition per lead.
BUNDLE_BINS = 1024

# Maximum number of Python rows a task holds at once; they take ten times the memory of the equivalent arrays.
ROWS_AT_ONCE = 500

NODE_SCHEMA = """treeID int, nodeData struct<id: int, prediction: double, impurity: double, impurityStats: array<double>,
    rawCount: bigint, gain: double, leftChild: int, rightChild: int,
    split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>>"""


class _CandidateSplits:
    """All candidate splits. A split sends a lead right if its bin in ``column`` is in ``[low, high]``."""

    def __init__(self, columns: Sequence[range], bin_edges: Sequence[np.ndarray]):
        self.starts = np.cumsum([0, *(len(edges) + 1 for edges in bin_edges)])
        self.inputs = columns[-1].stop
        rules, self.thresholds = [], []
        for column, (feature_indices, edges, start) in enumerate(
            zip(columns, bin_edges, self.starts)
        ):
            for i, edge in enumerate(edges.tolist()):
                low = start + i + 1
                last_bin = start + len(edges)
                is_numeric = len(feature_indices) == 1
                rules.append(
                    (column, low, last_bin, feature_indices[0])
                    if is_numeric
                    else (column, low, low, feature_indices[i])
                )
                self.thresholds.append(edge if is_numeric else 0.5)
        self.column, self.low, self.high, self.input = (
            np.array(rules, np.intp).reshape(-1, 4).T
        )
        self.bundles = _bundles(np.diff(self.starts).tolist())


@dataclass
class _Node:
    """A tree node. ``total`` is the residual sum of its ``count`` leads; its children are ``left`` and ``left + 1``."""

    count: float = 0.0
    total: float = 0.0
    gain: float = -1.0
    split: int = -1
    left: int = -1

    @property
    def prediction(self) -> float:
        return self.total / max(self.count, 1)


class _Tree:
    """A tree grown level by level.

    Each level lists (column, low, high, first child) per node. An unsplit node carries over as its own only child.
    """

    def __init__(self, number: int, weight: float):
        self.number = number
        self.weight = weight
        self.levels = []
        self.nodes = [_Node()]
        self.leaves = self.nodes.copy()


@dataclass(frozen=True)
class StaggeredBoosting:
    """Boosting trainer configured with the training parameters of :class:`leadsieve.models.trees.Boosting`."""

    trees: int
    depth: int
    learning_rate: float
    sample: float
    leaf_size: int
    seed: int
    checkpoint_trees: int
    trees_at_once: int

    def fit(
        self, leads: DataFrame, vector: str, columns: Sequence[range]
    ) -> GBTClassificationModel:
        """Fit a model to ``leads``, which should be materialized.

        Each of ``columns`` is an index range in ``vector``: one numeric feature, or one feature's one-hot indicators.
        """
        cached_rdds = [
            _values(leads, vector, columns).persist(StorageLevel.MEMORY_AND_DISK)
        ]
        try:
            bin_edges = _compute_bin_edges(cached_rdds[0], columns, leads.count())
            splits = _CandidateSplits(columns, bin_edges)
            cached_rdds.append(
                _bin_values(cached_rdds[0], bin_edges, splits).persist(
                    StorageLevel.MEMORY_AND_DISK
                )
            )
            finished, growing, num_applied, cache_count = [], [], 0, 0
            while len(finished) < self.trees:
                # The first tree has full weight and changes every residual, so it is grown on its own.
                num_started = len(finished) + len(growing)
                if num_started < self.trees and len(growing) < (
                    self.trees_at_once if finished else 1
                ):
                    growing.append(
                        _Tree(num_started, self.learning_rate if num_started else 1.0)
                    )
                if len(finished) - num_applied >= self.checkpoint_trees > 0:
                    update_margins, _ = self._tasks(finished[num_applied:], [], splits)
                    cached_rdds.append(
                        cached_rdds[-1]
                        .map(update_margins)
                        .persist(StorageLevel.MEMORY_AND_DISK)
                    )
                    num_applied, cache_count = len(finished), cache_count + 1
                    if cache_count % CACHES_PER_CHECKPOINT == 0:
                        cached_rdds[-1].checkpoint()
                _, compute_histograms = self._tasks(
                    finished[num_applied:], growing, splits
                )
                histograms = (
                    cached_rdds[-1]
                    .map(compute_histograms)
                    .treeReduce(lambda a, b: list(map(np.add, a, b)))
                )
                while len(cached_rdds) > 1:
                    cached_rdds.pop(0).unpersist()
                for tree, histogram in zip(growing, histograms, strict=True):
                    self._add_level(tree, histogram, splits)
                if len(growing[0].levels) >= self.depth:
                    finished.append(growing.pop(0))
        finally:
            for rdd in cached_rdds:
                rdd.unpersist()
        return _to_mllib_model(leads.sparkSession, finished, splits, vector)

    def _tasks(
        self,
        finished: Sequence[_Tree],
        growing: Sequence[_Tree],
        splits: _CandidateSplits,
    ) -> tuple[Callable, Callable]:
        """Return two functions to map over blocks of leads.

        The first adds the predictions of ``finished`` to the margins. The second does the same, then builds the
        residual histograms for ``growing``.
        """
        finished_specs = [
            (
                tree.levels,
                tree.weight * np.array([leaf.prediction for leaf in tree.leaves]),
            )
            for tree in finished
        ]
        growing_specs = [
            (tree.number, tree.levels, len(tree.leaves)) for tree in growing
        ]
        bin_offsets = splits.starts.tolist()
        bundles = splits.bundles
        sample_rate = self.sample
        seed = self.seed % 2**64

        def find_leaves(
            codes: np.ndarray, levels: Sequence[list], num_leaves: int, node: int = 0
        ) -> np.ndarray:
            """Return each lead's leaf index. Comparing whole narrow-dtype columns is far cheaper than per-row lookups."""
            if not levels:
                return np.full(codes.shape[1], node, np.min_scalar_type(num_leaves))
            column, low, high, child = levels[0][node]
            leaf_idx = find_leaves(codes, levels[1:], num_leaves, child)
            if low <= high:
                goes_right = (
                    codes[column] == low if low == high else codes[column] >= low
                )
                leaf_idx += goes_right.view(np.uint8) * (
                    find_leaves(codes, levels[1:], num_leaves, child + 1) - leaf_idx
                )
            return leaf_idx

        def update_margins(block: tuple) -> tuple:
            partition_id, signed_labels, codes, bundle_codes, margins = block
            for levels, outputs in finished_specs:
                margins = margins + outputs.take(
                    find_leaves(codes, levels, len(outputs))
                )
            return partition_id, signed_labels, codes, bundle_codes, margins

        def build_histogram(
            bundle_codes: np.ndarray,
            values: np.ndarray,
            leaf_idx: np.ndarray,
            num_leaves: int,
        ) -> np.ndarray:
            histogram = np.empty((bin_offsets[-1], num_leaves), np.complex64)
            cell_idx = np.empty_like(leaf_idx)
            for bundle, joint_codes in zip(bundles, bundle_codes):
                joint_histogram = np.zeros((*bundle.values(), num_leaves), complex)
                np.multiply(joint_codes, num_leaves, out=cell_idx, dtype=cell_idx.dtype)
                np.add.at(
                    joint_histogram.reshape(-1),
                    np.add(cell_idx, leaf_idx, out=cell_idx),
                    values,
                )
                for column in bundle:
                    other_axes = tuple(
                        axis for axis, other in enumerate(bundle) if other != column
                    )
                    histogram[bin_offsets[column] : bin_offsets[column + 1]] = (
                        joint_histogram.view(float).sum(other_axes).view(complex)
                    )
            return histogram.T.copy()

        def compute_histograms(block: tuple) -> list[np.ndarray]:
            partition_id, signed_labels, codes, bundle_codes, margins = update_margins(
                block
            )
            residuals = 2 * (signed_labels - np.tanh(margins))
            histograms = []
            for tree_id, levels, num_leaves in growing_specs:
                # The imaginary part holds the row count, so one addition accumulates both the sum and the count.
                values = (residuals if tree_id else signed_labels) + 1j
                if sample_rate < 1:
                    values *= (
                        np.random.default_rng([seed, tree_id, 0, partition_id]).random(
                            len(signed_labels)
                        )
                        < sample_rate
                    )
                histograms.append(
                    build_histogram(
                        bundle_codes,
                        values,
                        find_leaves(codes, levels, num_leaves).astype(np.intp),
                        num_leaves,
                    )
                )
            return histograms

        return update_margins, compute_histograms

    def _add_level(
        self, tree: _Tree, sums: np.ndarray, splits: _CandidateSplits
    ) -> None:
        """Grow the tree by one level, choosing for each leaf the split that most reduces residual variance."""
        prefix_sums = np.pad(np.cumsum(sums, axis=1, dtype=complex), ((0, 0), (1, 0)))
        parent = prefix_sums[:, splits.starts[1:2]]
        right = prefix_sums[:, splits.high + 1] - prefix_sums[:, splits.low]
        left = parent - right
        is_valid = (np.minimum(left.imag, right.imag) >= self.leaf_size) & (
            len(tree.levels) < self.depth
        )
        if self.sample < 1:
            rng = np.random.default_rng(
                [self.seed % 2**64, tree.number, len(tree.levels) + 1]
            )
            feature_mask = np.arange(splits.inputs) < math.ceil(
                self.sample * splits.inputs
            )
            is_valid &= rng.permuted(np.tile(feature_mask, (len(sums), 1)), axis=1)[
                :, splits.input
            ]
        mean_diffs = left.real / np.maximum(left.imag, 1) - right.real / np.maximum(
            right.imag, 1
        )
        gains = (
            is_valid
            * left.imag
            * right.imag
            * np.square(mean_diffs / np.maximum(parent.imag, 1))
        )
        level, leaves = [], []
        for i, node in enumerate(tree.leaves):
            node.count, node.total = parent[i, 0].imag, parent[i, 0].real
            if gains[i].max(initial=0) < MIN_SPLIT_GAIN:
                level.append((0, 1, 0, len(leaves)))
                leaves.append(node)
                continue
            best_split = gains[i].argmax()
            node.gain, node.split, node.left = (
                gains[i, best_split],
                best_split,
                len(tree.nodes),
            )
            level.append(
                (
                    splits.column[best_split],
                    splits.low[best_split],
                    splits.high[best_split],
                    len(leaves),
                )
            )
            children = [
                _Node(side[i, best_split].imag, side[i, best_split].real)
                for side in (left, right)
            ]
            tree.nodes += children
            leaves += children
        tree.levels, tree.leaves = [*tree.levels, np.array(level).tolist()], leaves


def _bundles(sizes: Sequence[int]) -> list[dict[int, int]]:
    """Pack columns into bundles using first-fit decreasing. Each bundle maps its columns to their bin counts."""
    bundles = []
    for column, size in sorted(enumerate(sizes), key=lambda entry: -entry[1]):
        target_bundle = next(
            (
                bundle
                for bundle in bundles
                if math.prod(bundle.values()) * size <= BUNDLE_BINS
            ),
            None,
        )
        # NumPy limits the number of array axes, and any number of constant columns would otherwise fit in one bundle.
        if target_bundle is None or size == 1:
            bundles.append(target_bundle := {})
        target_bundle[column] = size
    return bundles


def _values(leads: DataFrame, vector: str, columns: Sequence[range]) -> RDD:
    """Return one block per non-empty partition: (partition id, labels as -1 or +1, feature values by column).

    A value is either the numeric feature itself or the 1-based index of the active one-hot indicator.
    """
    column_by_feature = np.repeat(
        np.arange(len(columns)), [len(feature_indices) for feature_indices in columns]
    )
    code_by_feature = np.concatenate(
        [np.arange(len(feature_indices)) + 1 for feature_indices in columns]
    )

    def rows_to_arrays(rows: Sequence[Row]) -> tuple[np.ndarray, np.ndarray]:
        labels, index_lists, value_lists = zip(*rows)
        row_idx = np.repeat(
            np.arange(len(rows)), [len(indices) for indices in index_lists]
        )
        feature_idx = np.fromiter(chain.from_iterable(index_lists), int)
        flat_values = np.fromiter(chain.from_iterable(value_lists), float)
        values = np.zeros((len(columns), len(rows)))
        np.add.at(
            values,
            (column_by_feature[feature_idx], row_idx),
            flat_values * code_by_feature[feature_idx],
        )
        return 2 * np.array(labels, np.int8) - 1, values

    def partition_to_block(partition_id: int, rows: Iterator[Row]) -> Iterator[tuple]:
        if chunks := [
            rows_to_arrays(batch)
            for batch in iter(lambda: list(islice(rows, ROWS_AT_ONCE)), [])
        ]:
            yield partition_id, *map(np.hstack, zip(*chunks))

    unwrapped_df = leads.select(LABEL, unwrap_udt(col(vector)).alias("parts"))
    indices_sql = "coalesce(parts.indices, sequence(0, size(parts.values) - 1))"
    return unwrapped_df.selectExpr(
        LABEL, indices_sql, "parts.values"
    ).rdd.mapPartitionsWithIndex(partition_to_block)


def _compute_bin_edges(
    values: RDD, columns: Sequence[range], size: int
) -> list[np.ndarray]:
    """Return, for each column, the upper edge of every bin except the last."""
    step = math.ceil(size / QUANTILE_SAMPLE_SIZE)
    samples = np.hstack(values.map(lambda block: block[2][:, ::step]).collect())
    return [
        (
            _compute_quantile_cuts(sample)
            if len(indices) == 1
            else np.arange(len(indices)) + 0.5
        )
        for indices, sample in zip(columns, samples)
    ]


def _compute_quantile_cuts(values: np.ndarray) -> np.ndarray:
    distinct, counts = np.unique(values, return_counts=True)
    midpoints = (distinct[:-1] + distinct[1:]) / 2
    cum_counts = np.cumsum(counts).tolist()
    cuts = []
    if len(midpoints) < MAX_BINS:
        return midpoints
    for cut, cum_count, next_cum_count in zip(midpoints, cum_counts, cum_counts[1:]):
        target = (len(cuts) + 1) * len(values) / MAX_BINS
        if abs(cum_count - target) < abs(next_cum_count - target):
            cuts.append(cut)
    return np.array(cuts)


def _bin_values(
    values: RDD, bin_edges: Sequence[np.ndarray], splits: _CandidateSplits
) -> RDD:
    """Replace each block's values with global bin codes and per-bundle joint codes, and initialize its margins to 0."""
    bin_offsets = splits.starts
    bundles = splits.bundles

    def encode_block(block: tuple) -> tuple:
        partition_id, signed_labels, features = block
        bins = np.array(
            [np.searchsorted(cuts, column) for cuts, column in zip(bin_edges, features)]
        )
        bundle_codes = np.array(
            [
                np.ravel_multi_index(bins[list(bundle)], list(bundle.values()))
                for bundle in bundles
            ]
        )
        codes = (bins + bin_offsets[:-1, None]).astype(
            np.min_scalar_type(bin_offsets[-1])
        )
        return (
            partition_id,
            signed_labels,
            codes,
            bundle_codes.astype(np.min_scalar_type(bundle_codes.max())),
            np.zeros(len(signed_labels)),
        )

    return values.map(encode_block)


def _to_mllib_model(
    spark: SparkSession, trees: Sequence[_Tree], splits: _CandidateSplits, vector: str
) -> GBTClassificationModel:
    """Convert the trees to an MLlib model via its saved format, the only way MLlib accepts prebuilt trees.

    Node impurity (variance) is never read, so it is left at 0.
    """

    def build_metadata(class_name: str, **params: str | int) -> dict:
        base_metadata = {
            "class": f"org.apache.spark.ml.{class_name}",
            "uid": uuid.uuid4().hex,
            "sparkVersion": spark.version,
        }
        return base_metadata | {
            "timestamp": 0,
            "paramMap": params,
            "defaultParamMap": {"impurity": "variance"},
        }

    def serialize_node(number: int, node: _Node) -> tuple:
        impurity_stats = [node.count, node.total, node.total * node.prediction]
        common_fields = (
            number,
            node.prediction,
            0.0,
            impurity_stats,
            int(node.count),
            node.gain,
        )
        if node.left < 0:
            return *common_fields, -1, -1, (-1, [], -1)
        return (
            *common_fields,
            node.left,
            node.left + 1,
            (int(splits.input[node.split]), [splits.thresholds[node.split]], -1),
        )

    node_rows = [
        (tree.number, serialize_node(*indexed_node))
        for tree in trees
        for indexed_node in enumerate(tree.nodes)
    ]
    tree_class = "regression.DecisionTreeRegressionModel"
    tree_rows = [
        (tree.number, json.dumps(build_metadata(tree_class)), tree.weight)
        for tree in trees
    ]
    model_metadata = build_metadata(
        "classification.GBTClassificationModel",
        featuresCol=vector,
        labelCol=LABEL,
        maxIter=len(trees),
    )
    size_metadata = {"numFeatures": splits.inputs, "numTrees": len(trees)}
    with files.temporary_folder(spark, "boosted") as folder:
        create_local_table(spark, node_rows, NODE_SCHEMA).coalesce(1).write.parquet(
            f"{folder}/data"
        )
        create_local_table(spark, tree_rows, "_1 int, _2 string, _3 double").coalesce(
            1
        ).write.parquet(f"{folder}/treesMetadata")
        files.write_marker(
            spark, f"{folder}/metadata/part-00000", model_metadata | size_metadata
        )
        return GBTClassificationModel.load(folder)
