"""Deterministic train/test splits, stratified by the conversion label."""

from pyspark.sql import DataFrame

from leadsieve.columns import LABEL, LEAD_ID
from leadsieve.errors import InputError
from leadsieve.functions.expressions import literal, project
from leadsieve.functions.parsing import is_true
from leadsieve.functions.schema import require_columns
from leadsieve.operators.ordering import POSITION, ROWS_TOTAL, place_by_digest

SEED = 42
TEST_FRACTION = 0.2

IS_TRAIN = "split = 'train'"
IS_TEST = "split = 'test'"


def training_labels(leads: DataFrame) -> DataFrame:
    """Extract (lead_id, label) from raw leads. Leads not known to have converted get label 0."""
    require_columns(leads, ["is_converted"], "The lead table")
    return project(leads, lead_id="id", label=f"IF({is_true('is_converted')}, 1, 0)")


def stratified_split(
    labels: DataFrame, test_fraction: float = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add each lead's ``position`` within its label and its ``split``. The lowest positions form the test set.

    Leads are ordered by a hash of the seed and lead id. Unlike random sampling, this gives exact proportions
    and the same split regardless of partitioning.
    """
    if not 0 <= test_fraction <= 1:
        raise InputError(
            f"The test share must lie between 0 and 1, not {test_fraction}"
        )
    ranked = place_by_digest(
        labels, f"md5({literal(f'{seed}:')} || {LEAD_ID})", [LEAD_ID], within=[LABEL]
    )
    test_size = f"floor({literal(float(test_fraction))} * {ROWS_TOTAL} + 0.5D)"
    return project(
        ranked,
        LEAD_ID,
        LABEL,
        position=POSITION,
        split=f"IF({POSITION} <= {test_size}, 'test', 'train')",
    )
