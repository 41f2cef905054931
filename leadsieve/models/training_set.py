"""Training data with the class counts and fitted preprocessing shared by all classifiers."""

import math
from collections.abc import Callable, Hashable
from dataclasses import dataclass, field, replace
from threading import Lock
from typing import TypeVar

from pyspark.sql import DataFrame

from leadsieve.columns import LABEL, LEAD_ID
from leadsieve.errors import UnusableModelError
from leadsieve.functions.expressions import (
    with_columns,
    literal,
    literal_list,
    project,
    aggregate_by,
)
from leadsieve.functions.schema import require_columns
from leadsieve.models.preprocessing import FeatureSet, Preprocessing
from leadsieve.operators.lookups import filter_by_keys
from leadsieve.operators.ordering import POSITION, place_by_digest
from leadsieve.runtime import checkpoint, checkpoint_measured

T = TypeVar("T")

# Class weight column that gives both labels the same total weight.
BALANCED_WEIGHT = "balanced_weight"

# Sampling prefilters to the lowest hashes, with a safety margin of this many standard deviations in the row count.
SPARE_DEVIATIONS = 8


@dataclass(frozen=True)
class TrainingSet:
    """Prepared training data. ``rows`` has its nulls imputed and includes a balanced class weight column."""

    rows: DataFrame
    size: int
    positives: int
    preprocessing: Preprocessing
    _shared: dict = field(default_factory=dict, init=False, repr=False, compare=False)
    _locks: dict = field(default_factory=dict, init=False, repr=False, compare=False)

    @classmethod
    def of(cls, train_df: DataFrame, features: FeatureSet) -> "TrainingSet":
        """Build a training set from a materialized DataFrame with a ``label`` column."""
        required_cols = (LEAD_ID, LABEL, *features.numbers, *features.categories)
        rows = project(
            require_columns(train_df, required_cols, "The training table"),
            *required_cols,
        )
        size, positives = aggregate_by(
            rows, size="count(*)", positives=f"count_if({LABEL} = 1)"
        ).first()
        if positives in (0, size):
            raise UnusableModelError(
                "Training needs both converted and unconverted leads"
            )
        preprocessing = Preprocessing.fit(rows, features, size)
        return cls(
            _with_balanced_weights(preprocessing.fill(rows), size, positives),
            size,
            positives,
            preprocessing,
        )

    def at_most(self, size: int, seed: int) -> "TrainingSet":
        """Return a sample of at most ``size`` leads, stratified by label and selected by a hash of the lead ID.

        The sample reuses the preprocessing fitted on all leads. It is checkpointed once and shared between models.
        """
        if size < 2:
            raise UnusableModelError("Training needs at least two leads")
        if self.size <= size:
            return self
        return self.once(("sample", size, seed), lambda: self._sample(size, seed))

    def once(self, key: Hashable, build: Callable[[], T]) -> T:
        """Memoize ``build()`` under ``key``. The first caller computes the value while concurrent callers block."""
        with self._locks.setdefault(key, Lock()):
            if key not in self._shared:
                self._shared[key] = build()
            return self._shared[key]

    def lay_out(self, inputs: DataFrame, rows_per_task: int) -> DataFrame:
        """Repartition and checkpoint ``inputs``, without the lead ID, for iterative training.

        Rows are partitioned and sorted by lead ID only, so seeded sampling produces the same model on any cluster.
        """
        sorted_df = inputs.repartition(
            math.ceil(self.size / rows_per_task), LEAD_ID
        ).sortWithinPartitions(LEAD_ID)
        return checkpoint(sorted_df.drop(LEAD_ID))

    def _sample(self, size: int, seed: int) -> "TrainingSet":
        """Rank only leads with low hashes, falling back to all leads if too few pass. Both give the same sample."""
        positives = min(max(round(size * self.positives / self.size), 1), size - 1)
        hash_expr = f"md5({literal(f'sample {seed}:')} || {LEAD_ID})"
        thresholds = _compute_hash_threshold(
            positives, self.positives
        ), _compute_hash_threshold(size - positives, self.size - self.positives)
        for prefilter in (
            f"coalesce({hash_expr}, '') < IF({LABEL} = 1, {literal_list(thresholds)})",
            "true",
        ):
            ranked_df = place_by_digest(
                self.rows.select(LEAD_ID, LABEL).filter(prefilter),
                hash_expr,
                [LEAD_ID],
                within=[LABEL],
            )
            selected_df = ranked_df.filter(
                f"{POSITION} <= IF({LABEL} = 1, {positives}, {size - positives})"
            )
            sampled_ids_df, metrics = checkpoint_measured(
                selected_df.select(LEAD_ID), size="count(*)"
            )
            if metrics["size"] >= size:
                break
        rows = checkpoint(
            _with_balanced_weights(
                filter_by_keys(self.rows, sampled_ids_df), size, positives
            )
        )
        return replace(self, rows=rows, size=size, positives=positives)


def _compute_hash_threshold(target_count: int, leads: int) -> str:
    """Return a string bound that slightly more than ``target_count`` of ``leads`` hex hashes are expected to sort below."""
    fraction = (target_count + SPARE_DEVIATIONS * math.sqrt(target_count)) / leads
    return f"{int(fraction * 16**12):012x}" if fraction < 1 else "g"


def _with_balanced_weights(rows: DataFrame, size: int, positives: int) -> DataFrame:
    return with_columns(
        rows,
        **{
            BALANCED_WEIGHT: f"{size} / 2 / IF({LABEL} = 1, {positives}, {size - positives})"
        },
    )
