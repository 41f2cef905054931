"""Random forest and gradient-boosted tree models backed by MLlib.

Categories with enough training leads to fill a leaf are one-hot encoded as sparse indicators. Rarer ones, such as most
owners, can only be split on as a group, using the lifts from :mod:`leadsieve.models.rare_categories`. No feature
depends on a lead's own label, which avoids target leakage.
"""

import math
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, fields, replace
from itertools import accumulate, pairwise

from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import CountVectorizerModel, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from leadsieve.columns import LABEL, LEAD_ID
from leadsieve.errors import InputError
from leadsieve.functions.expressions import function_call, with_columns, literal
from leadsieve.functions.schema import require_columns
from leadsieve.models import batch_scoring
from leadsieve.models.batch_scoring import Ensemble
from leadsieve.models.boosting import StaggeredBoosting
from leadsieve.models.preprocessing import (
    FeatureSet,
    FillValues,
    category_term_name,
    number_term,
)
from leadsieve.models.rare_categories import Lifts, compute_significant_lifts
from leadsieve.models.training_set import BALANCED_WEIGHT, TrainingSet
from leadsieve.operators.splitting import SEED
from leadsieve.runtime import checkpoint
from leadsieve.sources import files
from leadsieve.sources.tables import create_local_table, read_table, write_table

ENSEMBLE_CLASSES = {
    cls.__name__: cls
    for cls in (RandomForestClassificationModel, GBTClassificationModel)
}

VECTOR_COLUMN = "_vector"
OUTPUT_COLUMNS = {
    "rawPredictionCol": "_votes",
    "probabilityCol": "_chances",
    "predictionCol": "_prediction",
}

# A conversion rate estimated from fewer leads than this is mostly noise.
MIN_LEAF_SIZE = 100

# Boosting scans the training data once per tree level, so larger training sets are downsampled to this size.
MAX_TRAINING_LEADS = 200_000

# The maximum tree depth that MLlib supports.
MAX_TREE_DEPTH = 30


@dataclass(frozen=True)
class TreeInputs:
    """Encodes leads as feature vectors. ``indicators`` lists the (slot, value) of each one-hot encoded category."""

    features: FeatureSet
    fills: FillValues
    indicators: Sequence[tuple[int, str]]
    lifts: Mapping[str, Lifts]

    @classmethod
    def fit(
        cls, training_set: TrainingSet, sample: TrainingSet, leaf_size: int
    ) -> "TreeInputs":
        """Fit the encoding for ``sample``. The sample size bounds the feature count, regardless of cardinality."""
        preprocessing = training_set.preprocessing
        frequent_df = preprocessing.categories.filter(
            f"n >= {literal(leaf_size * training_set.size / sample.size)}"
        )
        indicators = sorted(frequent_df.select("slot", "value").collect())
        return cls(
            preprocessing.features,
            preprocessing.fills,
            indicators,
            compute_significant_lifts(sample, leaf_size),
        )

    @property
    def names(self) -> list[str]:
        indicator_names = (
            category_term_name(self.features.categories[slot], value)
            for slot, value in self.indicators
        )
        return [
            *map(number_term, self.features.numbers),
            *indicator_names,
            *(f"lift__{name}" for name in self.lifts),
        ]

    @property
    def columns(self) -> list[range]:
        """The vector index ranges of each numeric feature, each categorical feature's indicators, and each lift."""
        indicator_counts = Counter(slot for slot, _ in self.indicators).values()
        sizes = [
            *[1] * len(self.features.numbers),
            *indicator_counts,
            *[1] * len(self.lifts),
        ]
        return [range(*bounds) for bounds in pairwise(accumulate(sizes, initial=0))]

    def apply(self, df: DataFrame, is_training: bool = False) -> DataFrame:
        """Add ``VECTOR_COLUMN`` without a shuffle. Nulls in the original columns are preserved."""
        require_columns(df, self.fills, "The table to be scored")
        imputed_exprs = {
            name: f"coalesce({name}, {literal(fill)})"
            for name, fill in self.fills.items()
        }
        numeric_exprs = {
            f"_number_{slot}": f"double({imputed_exprs[name]})"
            for slot, name in enumerate(self.features.numbers)
        }
        encoded_df = with_columns(df, **numeric_exprs)
        input_cols = list(numeric_exprs)
        if self.indicators:
            token_exprs = (
                f"concat_ws(':', '{slot}', {imputed_exprs[name]})"
                for slot, name in enumerate(self.features.categories)
            )
            vocabulary = [f"{slot}:{value}" for slot, value in self.indicators]
            encoder = CountVectorizerModel.from_vocabulary(
                vocabulary, "_categories", "_indicators"
            )
            encoded_df = encoder.transform(
                with_columns(
                    encoded_df, _categories=function_call("array", token_exprs)
                )
            ).drop("_categories")
            input_cols.append("_indicators")
        for index, (name, lifts) in enumerate(self.lifts.items()):
            input_cols.append(f"_lift_{index}")
            indexer = StringIndexerModel.from_labels(
                list(lifts.categories), "_category", "_place", handleInvalid="keep"
            )
            indexed_df = indexer.transform(
                with_columns(encoded_df, _category=imputed_exprs[name])
            )
            encoded_df = with_columns(
                indexed_df, **{input_cols[-1]: lifts.of("_place", is_training)}
            ).drop("_category", "_place")
        return (
            VectorAssembler(inputCols=input_cols, outputCol=VECTOR_COLUMN)
            .transform(encoded_df)
            .drop(*input_cols)
        )


@dataclass(frozen=True)
class TreeModel:
    """A fitted ensemble with its preprocessing."""

    inputs: TreeInputs
    ensemble: Ensemble

    def predict(self, df: DataFrame, row_key: Sequence[str] = (LEAD_ID,)) -> DataFrame:
        """Add a ``probability`` column."""
        encoded_df = self.inputs.apply(df)
        if batch_scoring.should_use_batch_scoring(self.ensemble):
            probability_col = batch_scoring.probability(
                df.sparkSession, self.ensemble, VECTOR_COLUMN
            )
            return encoded_df.withColumn("probability", probability_col).drop(
                VECTOR_COLUMN
            )
        output_params = {
            self.ensemble.getParam(name): column
            for name, column in OUTPUT_COLUMNS.items()
        }
        predictions_df = self.ensemble.transform(encoded_df, output_params)
        probabilities = vector_to_array(col(OUTPUT_COLUMNS["probabilityCol"]))
        return predictions_df.withColumn("probability", probabilities[1]).drop(
            VECTOR_COLUMN, *OUTPUT_COLUMNS.values()
        )

    def weights(self) -> dict[str, float]:
        """Return the impurity-based importance of each feature."""
        return dict(
            zip(
                self.inputs.names,
                self.ensemble.featureImportances.toArray().tolist(),
                strict=True,
            )
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Overwrite the model at ``path``. The marker file is written last, so a partial write is never loaded."""
        write_table(
            create_local_table(
                spark, self.inputs.indicators, "slot int, value string"
            ).coalesce(1),
            path,
        )
        self.ensemble.save(f"{path}/_ensemble")
        metadata = {
            "ensemble": type(self.ensemble).__name__,
            "features": asdict(self.inputs.features),
            "fills": self.inputs.fills,
            "lifts": self.inputs.lifts,
        }
        files.write_marker(spark, f"{path}/_model.json", metadata)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TreeModel | None":
        """Load the tree model at ``path``, or return None if the path does not contain one."""
        metadata = files.read_marker(spark, f"{path}/_model.json")
        if metadata is None:
            return None
        features = FeatureSet(**metadata["features"])
        indicators = sorted(read_table(spark, path).collect())
        ensemble = ENSEMBLE_CLASSES[metadata["ensemble"]].load(f"{path}/_ensemble")
        lifts = {
            name: Lifts(*values) for name, values in metadata.get("lifts", {}).items()
        }
        return cls(TreeInputs(features, metadata["fills"], indicators, lifts), ensemble)


@dataclass(frozen=True)
class Forest:
    """A random forest. If ``depth`` is None, trees are fully grown, subject to at least ``leaf_size`` leads per leaf.

    Training uses a deterministic stratified sample of at most ``max_leads``. Driver and executor memory are both
    bounded: the leaf size is increased if the forest could otherwise exceed ``max_nodes``, and each task processes only
    as many nodes at a time as fit in ``split_memory_mb``.
    """

    trees: int = 300
    depth: int | None = 6
    balanced: bool = True
    leaf_size: int = MIN_LEAF_SIZE
    max_leads: int = MAX_TRAINING_LEADS
    seed: int = SEED
    max_nodes: int = 1_000_000
    split_memory_mb: int = 256

    def __post_init__(self) -> None:
        if (
            not 0 < self.trees <= self.max_nodes
            or self.leaf_size < 1
            or not 0 <= (self.depth or 0) <= MAX_TREE_DEPTH
        ):
            raise InputError(
                f"A forest needs trees, room for them, leaves with leads and a depth up to {MAX_TREE_DEPTH}"
            )

    def leaf_size_for(self, num_leads: int) -> int:
        """Return the minimum leaf size when training on ``num_leads`` leads. A tree with n leaves has 2n - 1 nodes."""
        max_leaves = (self.max_nodes // self.trees + 1) // 2
        if self.depth is not None and 2**self.depth <= max_leaves:
            return self.leaf_size
        return max(
            self.leaf_size, math.ceil(min(num_leads, self.max_leads) / max_leaves)
        )

    def fit(self, training_set: TrainingSet) -> TreeModel:
        estimator = RandomForestClassifier(
            numTrees=self.trees,
            maxDepth=MAX_TREE_DEPTH if self.depth is None else self.depth,
            maxMemoryInMB=self.split_memory_mb,
            featureSubsetStrategy="sqrt",
            seed=self.seed,
            **({"weightCol": BALANCED_WEIGHT} if self.balanced else {}),
        )
        # Use smaller partitions: a forest makes few passes over the data, but each pass covers all of its trees.
        return _fit(
            estimator,
            training_set,
            replace(self, leaf_size=self.leaf_size_for(training_set.size)),
            per_task=5_000,
        )


@dataclass(frozen=True)
class Boosting:
    """Gradient-boosted trees with log loss. ``sample`` is the fraction of rows per tree and of features per split.

    See :class:`Forest` for ``leaf_size`` and ``max_leads``. Two settings affect only training time: ``cache_node_ids``
    makes MLlib cache each row's node between levels, which slows down shallow trees, and ``checkpoint_trees`` is the
    checkpoint interval for intermediate predictions. With ``trees_at_once`` above 1, consecutive trees share passes
    over the data (see :mod:`leadsieve.models.boosting`), which suits many iterations at a low learning rate.
    """

    trees: int = 300
    depth: int = 5
    learning_rate: float = 0.05
    sample: float = 1.0
    leaf_size: int = MIN_LEAF_SIZE
    max_leads: int = MAX_TRAINING_LEADS
    seed: int = SEED
    cache_node_ids: bool = False
    checkpoint_trees: int = 10
    trees_at_once: int = 1

    def __post_init__(self) -> None:
        if (
            min(self.trees, self.leaf_size, self.trees_at_once) < 1
            or not 0 <= self.depth <= MAX_TREE_DEPTH
        ):
            raise InputError(
                f"Boosting needs trees, leaves with leads and a depth up to {MAX_TREE_DEPTH}"
            )
        if not (0 < self.learning_rate <= 1 and 0 < self.sample <= 1):
            raise InputError(
                "The learning rate and the sampled share must be above 0 and at most 1"
            )

    def fit(self, training_set: TrainingSet) -> TreeModel:
        if self.trees_at_once > 1:
            inputs, train_df = _prepare_training_data(
                training_set, self, per_task=50_000
            )
            booster = StaggeredBoosting(
                *(getattr(self, field.name) for field in fields(StaggeredBoosting))
            )
            return TreeModel(
                inputs, booster.fit(train_df, VECTOR_COLUMN, inputs.columns)
            )
        estimator = GBTClassifier(
            maxIter=self.trees,
            maxDepth=self.depth,
            stepSize=self.learning_rate,
            subsamplingRate=self.sample,
            featureSubsetStrategy=str(self.sample) if self.sample < 1 else "all",
            cacheNodeIds=self.cache_node_ids,
            checkpointInterval=self.checkpoint_trees,
            seed=self.seed,
        )
        return _fit(estimator, training_set, self, per_task=10_000)


def _fit(
    estimator: RandomForestClassifier | GBTClassifier,
    training_set: TrainingSet,
    config: Forest | Boosting,
    per_task: int,
) -> TreeModel:
    inputs, train_df = _prepare_training_data(training_set, config, per_task)
    estimator.setParams(
        featuresCol=VECTOR_COLUMN, labelCol=LABEL, minInstancesPerNode=config.leaf_size
    )
    return TreeModel(inputs, estimator.fit(train_df))


def _prepare_training_data(
    training_set: TrainingSet, config: Forest | Boosting, per_task: int
) -> tuple[TreeInputs, DataFrame]:
    """Sample, encode and repartition the training data. Each step is cached and reused by models with matching settings."""
    sample = training_set.at_most(config.max_leads, config.seed)

    def encode_sample() -> tuple[TreeInputs, DataFrame]:
        inputs = TreeInputs.fit(training_set, sample, config.leaf_size)
        vectors_df = inputs.apply(sample.rows, is_training=True).select(
            LEAD_ID, LABEL, BALANCED_WEIGHT, VECTOR_COLUMN
        )
        return inputs, checkpoint(vectors_df)

    inputs, vectors_df = sample.once(("vectors", config.leaf_size), encode_sample)
    return inputs, sample.once(
        ("layout", config.leaf_size, per_task),
        lambda: sample.lay_out(vectors_df, per_task),
    )
