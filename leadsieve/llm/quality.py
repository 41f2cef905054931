"""Document quality classifier based on a factorisation machine (Rendle, "Factorization Machines", 2010).

Each feature has a weight and a low-rank factor vector, and each pairwise interaction is the inner product of two
factor vectors. The sum over all pairs equals half the difference between the squared sum and the sum of squares, so
scoring a document is linear in its number of features.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType

from leadsieve.functions.expressions import (
    with_columns,
    literal,
    project,
    quoted,
    aggregate_by,
)
from leadsieve.llm.quality_features import (
    NUM_FEATURES,
    STATISTICS_OFFSET,
    extract_document_features,
)
from leadsieve.llm.ragged import RaggedArray, run_offsets
from leadsieve.llm.tasks import Columns, map_groups, map_slices
from leadsieve.operators.ordering import first_per_group


@dataclass(frozen=True)
class Training:
    """Hyperparameters for fitting the model with AdaGrad in a single task, on at most ``max_documents`` examples.

    Training runs for ``epochs`` shuffled epochs. Small samples get extra epochs to reach at least ``steps`` updates.
    """

    max_documents: int = 10_000
    rank: int = 8
    epochs: int = 2
    steps: int = 400
    batch_size: int = 32
    learning_rate: float = 0.1
    factor_learning_rate: float = 0.01
    penalty: float = 0.003
    seed: int = 0


@dataclass(frozen=True)
class QualityModel:
    """Fitted model. ``parameters`` holds [weight, *factors] per feature; ``centers`` is subtracted from the values."""

    bias: float
    parameters: np.ndarray
    centers: np.ndarray
    metadata: tuple[str, ...] = ()

    def probabilities(self, features: RaggedArray, values: np.ndarray) -> np.ndarray:
        terms = (
            self.parameters.take(features.values, axis=0)
            * (values - self.centers[features.values])[:, None]
        )
        return _predict_probabilities(self.bias, features.holding(terms))[0]


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str] = (),
    training: Training = Training(),
) -> QualityModel:
    """Train a model to predict the 0/1 ``quality`` in ``labels`` from the full ``text`` and ``metadata`` of ``docs``.

    The training sample is the documents with the smallest ``doc_id`` hashes, deduplicated by id. Labels that are not
    0 or 1, conflict with each other or match no document are ignored. With no valid labels, every score is 0.5.
    """
    inputs = _prepare_inputs(docs, metadata)
    valid_labels = project(
        labels.filter("quality IN (0, 1)"),
        doc_id="bigint(doc_id)",
        quality="int(quality)",
    )
    consistent_labels = aggregate_by(
        valid_labels, "doc_id", label="avg(quality)"
    ).filter("label IN (0, 1)")
    hashed_labels = with_columns(
        consistent_labels.join(inputs, "doc_id", "left_semi"),
        draw=f"xxhash64({training.seed}, doc_id)",
    )
    sampled_labels = hashed_labels.orderBy("draw", "doc_id").limit(
        training.max_documents
    )
    examples = first_per_group(
        inputs.join(sampled_labels.hint("broadcast"), "doc_id"),
        ["doc_id"],
        ", ".join(inputs.columns),
    )

    def featurize_batch(batch: pa.RecordBatch) -> Columns:
        features, values = _extract_features(batch, metadata)
        feature_columns = {
            "features": features.to_binary(),
            "amounts": features.holding(values).to_binary(),
        }
        return {
            "model": [0] * len(batch),
            "doc_id": batch["doc_id"],
            "label": batch["label"],
            **feature_columns,
        }

    vectors = map_slices(
        examples,
        featurize_batch,
        "model int, doc_id bigint, label double, features binary, amounts binary",
    )
    schema = "bias double, parameters binary, centers binary"
    for row in map_groups(
        vectors, ["model"], lambda sample: _fit_parameters(sample, training), schema
    ).collect():
        parameters = np.frombuffer(row.parameters, np.float32).reshape(NUM_FEATURES, -1)
        return QualityModel(
            row.bias,
            parameters,
            np.frombuffer(row.centers, np.float32),
            tuple(metadata),
        )
    return QualityModel(
        0.0,
        np.zeros((NUM_FEATURES, 1), np.float32),
        np.zeros(NUM_FEATURES, np.float32),
        tuple(metadata),
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return (doc_id, score) for every row, without a shuffle. The score is the estimated probability of label 1.

    Scores depend only on the full ``text`` and the model's metadata columns, so identical rows get the same score.
    Null text is treated as empty, and null metadata as its own category. Null and duplicate ids are passed through.
    Empty input returns no rows.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score_batch(batch: pa.RecordBatch) -> Columns:
        features, values = _extract_features(batch, broadcast_model.value.metadata)
        return {
            "doc_id": batch["doc_id"],
            "score": broadcast_model.value.probabilities(features, values),
        }

    return map_slices(
        _prepare_inputs(docs, model.metadata),
        score_batch,
        "doc_id bigint, score double",
    )


def _prepare_inputs(docs: DataFrame, metadata: Sequence[str]) -> DataFrame:
    """Hash each metadata value with its column name. Numbers are first bucketed by sign and power of two."""
    hash_exprs = {}
    for index, name in enumerate(metadata):
        value_expr = quoted(name)
        if isinstance(docs.schema[name].dataType, NumericType):
            value_expr = (
                f"signum({value_expr}) * ceil(log2(1 + abs(double({value_expr}))))"
            )
        hash_exprs[f"metadata_{index}"] = f"xxhash64({literal(name)}, {value_expr})"
    return project(docs, doc_id="bigint(doc_id)", text="text", **hash_exprs)


def _extract_features(
    batch: pa.RecordBatch, metadata: Sequence[str]
) -> tuple[RaggedArray, np.ndarray]:
    return extract_document_features(
        batch["text"],
        [batch[f"metadata_{index}"].to_numpy() for index in range(len(metadata))],
    )


def _predict_probabilities(
    bias: float, terms: RaggedArray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the probabilities and factor sums, given each feature's parameters multiplied by its value."""
    sums = terms.sums()
    sum_of_squares = terms.holding(
        np.einsum("nk,nk->n", terms.values[:, 1:], terms.values[:, 1:])
    ).sums()
    logits = (
        bias
        + sums[:, 0].astype(np.float64)
        + (np.square(sums[:, 1:]).sum(axis=1) - sum_of_squares) / 2
    )
    return (1 + np.tanh(logits / 2)) / 2, sums[:, 1:]


def _shuffled_batches(
    num_examples: int, training: Training, rng: np.random.Generator
) -> Iterator[np.ndarray]:
    num_batches = math.ceil(num_examples / training.batch_size)
    for _ in range(max(training.epochs, math.ceil(training.steps / num_batches))):
        yield from np.array_split(rng.permutation(num_examples), num_batches)


def _fit_parameters(sample: pa.Table, training: Training) -> Columns:
    """Minimize the log loss. Each step updates and regularizes only the features present in its mini-batch."""
    sample = sample.sort_by("doc_id")
    features = RaggedArray.from_binary(sample["features"], np.int32)
    labels = sample["label"].to_numpy()
    values = RaggedArray.from_binary(sample["amounts"], np.float32).values
    centers = (np.bincount(features.values, values, NUM_FEATURES) / len(labels)).astype(
        np.float32
    )
    centers[:STATISTICS_OFFSET] = 0
    values = features.holding(values - centers[features.values])

    rng = np.random.default_rng(training.seed)
    parameters = np.zeros((NUM_FEATURES, 1 + training.rank), np.float32)
    seen_features = np.flatnonzero(np.bincount(features.values))
    parameters[seen_features, 1:] = rng.normal(
        0, 0.01, (len(seen_features), training.rank)
    )
    learning_rates = np.array(
        [training.learning_rate, *[training.factor_learning_rate] * training.rank],
        np.float32,
    )
    squared_gradients = np.full_like(parameters, 0.01)
    bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    for rows in _shuffled_batches(len(labels), training, rng):
        batch = features.take(rows)
        batch_values = values.take(rows).values[:, None]
        terms = parameters.take(batch.values, axis=0) * batch_values
        probabilities, factor_sums = _predict_probabilities(bias, batch.holding(terms))
        errors = ((probabilities - labels[rows]) / len(rows)).astype(np.float32)
        row_ids = batch.owners()
        term_gradients = (
            errors[row_ids, None]
            * batch_values
            * np.hstack(
                [np.ones_like(batch_values), factor_sums[row_ids] - terms[:, 1:]]
            )
        )
        order = np.argsort(batch.values)
        offsets = run_offsets(batch.values[order])
        active_features = batch.values[order[offsets[:-1]]]
        active_params = parameters.take(active_features, axis=0)
        gradient = (
            RaggedArray(term_gradients.take(order, axis=0), offsets).sums()
            + training.penalty * active_params
        )
        squared_gradients[active_features] = accumulator = (
            squared_gradients.take(active_features, axis=0) + gradient * gradient
        )
        parameters[active_features] = (
            active_params - learning_rates * gradient / np.sqrt(accumulator)
        )
        bias -= training.learning_rate * float(errors.sum())
    return {
        "bias": [bias],
        "parameters": [parameters.tobytes()],
        "centers": [centers.tobytes()],
    }
