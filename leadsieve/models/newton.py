"""Hessian-free Newton's method (Newton-CG) for an L2-regularized log loss.

The Hessian has an entry for every pair of terms that co-occur in a lead, so it would grow with the data. Each step is
instead solved by conjugate gradients, which only needs Hessian-vector products, each costing one pass over the leads.
Tasks only emit vectors with one entry per term, summed over all the leads in their partition.

Lead features are ill-conditioned, so each gradient pass also computes a preconditioner: the Hessian rows for a bounded
subset of terms (the core), and a diagonal for all others. If no lead has two or more non-core terms, the preconditioner
is the exact Hessian and a step needs no Hessian-vector products.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from leadsieve.errors import UnusableModelError
from leadsieve.functions.expressions import aggregate_by
from leadsieve.runtime import checkpoint

# The fit has converged when a step changes no coefficient by more than this. The remaining error is roughly its square.
STEP_TOLERANCE = 1e-3
MAX_STEPS = 100

# Relative residual tolerances for conjugate gradients, for intermediate steps and for the final step.
STEP_PRECISION, LAST_STEP_PRECISION = 0.05, 1e-3
MAX_PRODUCTS_PER_STEP = 500

# A relative increase in loss below this is treated as floating-point error.
LOSS_TOLERANCE = 1e-12

# Row indices of the array that a pass accumulates. TOTALS holds the loss, then the number of leads with 2+ non-core terms.
TOTALS, SLOPES, DIAGONAL, FIRST_CORE_ROW = range(4)


@dataclass(frozen=True)
class LogLoss:
    """The objective over a checkpointed table of leads, with an L2 penalty on every term except the first.

    ``leads`` is the output of :func:`serialize_blocks`. Each lead has the label, the weight and the values of the
    leading dense terms as doubles, followed by one long per categorical feature with the index of its active term.
    ``core`` lists term indices in ascending order and must include the dense terms.
    """

    leads: DataFrame
    width: int
    core: np.ndarray

    @cached_property
    def ridge(self) -> np.ndarray:
        return (np.arange(self.width) > 0).astype(float)

    def minimum(self) -> np.ndarray:
        """Return the coefficients that minimize the objective, halving any step that increases it."""
        best_coefficients = np.zeros(self.width)
        best_loss = np.inf
        step = np.zeros(self.width)
        for _ in range(MAX_STEPS):
            candidate = best_coefficients + step
            sums = self._summed(candidate)
            loss = sums[TOTALS, 0] + self.ridge @ np.square(candidate) / 2
            if not loss <= best_loss * (1 + LOSS_TOLERANCE):
                step /= 2
                continue
            best_coefficients = candidate
            best_loss = loss
            step = self._step(candidate, sums)
            if np.abs(step).max() <= STEP_TOLERANCE:
                return best_coefficients + step
        raise UnusableModelError(
            f"The logistic fit has not converged in {MAX_STEPS} steps"
        )

    def hessian_times(
        self, direction: np.ndarray, coefficients: np.ndarray
    ) -> np.ndarray:
        """Return the product of the objective's Hessian at ``coefficients`` with ``direction``."""
        return self._summed(coefficients, direction)[SLOPES] + self.ridge * direction

    def _step(self, coefficients: np.ndarray, sums: np.ndarray) -> np.ndarray:
        precondition = self._preconditioner(sums)
        residual = -sums[SLOPES] - self.ridge * coefficients
        step = np.zeros(self.width)
        direction = precondition(residual)
        sq_norm = initial_sq_norm = residual @ direction
        if not sums[TOTALS, 1:].any() or not sq_norm:
            return direction
        for _ in range(MAX_PRODUCTS_PER_STEP):
            hessian_product = self.hessian_times(direction, coefficients)
            step_size = sq_norm / (direction @ hessian_product)
            step = step + step_size * direction
            residual = residual - step_size * hessian_product
            preconditioned_residual = precondition(residual)
            sq_norm, previous_sq_norm = residual @ preconditioned_residual, sq_norm
            if (
                sq_norm
                <= initial_sq_norm
                * (
                    STEP_PRECISION
                    if np.abs(step).max() > STEP_TOLERANCE
                    else LAST_STEP_PRECISION
                )
                ** 2
            ):
                return step
            direction = preconditioned_residual + sq_norm / previous_sq_norm * direction
        raise UnusableModelError(
            "The logistic fit has not converged: its inputs are too badly conditioned"
        )

    def _preconditioner(self, sums: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
        """Build a solver from the core rows and the diagonal, eliminating non-core terms with the Schur complement."""
        core_rows = sums[FIRST_CORE_ROW:]
        inverse_diagonal = 1 / (sums[DIAGONAL] + 1)
        inverse_diagonal[self.core] = 0
        schur_complement = (
            core_rows[:, self.core]
            + np.diag(self.ridge[self.core])
            - core_rows * inverse_diagonal @ core_rows.T
        )

        def solve(rhs: np.ndarray) -> np.ndarray:
            core_solution = np.linalg.solve(
                schur_complement, rhs[self.core] - core_rows @ (inverse_diagonal * rhs)
            )
            solution = inverse_diagonal * (rhs - core_solution @ core_rows)
            solution[self.core] = core_solution
            return solution

        return solve

    def _summed(
        self, coefficients: np.ndarray, direction: np.ndarray | None = None
    ) -> np.ndarray:
        """Run one pass over the leads. Given ``direction``, compute only its Hessian-vector product, in ``SLOPES``."""
        sums = np.zeros(
            (
                FIRST_CORE_ROW + len(self.core) if direction is None else SLOPES + 1,
                self.width,
            )
        )
        broadcast_vectors = self.leads.sparkSession.sparkContext.broadcast(
            (coefficients, direction)
        )
        partial_sums_df = self.leads.mapInArrow(
            _make_partition_fn(broadcast_vectors, self.core, sums.shape),
            "place bigint, total double",
        )
        totals = aggregate_by(partial_sums_df, "place", total="sum(total)").toArrow()
        broadcast_vectors.destroy()
        sums.flat[totals["place"].to_numpy()] = totals["total"].to_numpy()
        return sums


def serialize_blocks(leads: DataFrame) -> DataFrame:
    """Checkpoint each Arrow batch as one binary value, so that later passes skip the row-to-Arrow conversion."""

    def serialize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(
                sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="lz4")
            ) as writer:
                writer.write_batch(batch)
            yield pa.record_batch(
                [pa.array([sink.getvalue().to_pybytes()])], names=["block"]
            )

    return checkpoint(leads.mapInArrow(serialize_batches, "block binary"))


def _make_partition_fn(
    broadcast_vectors: Broadcast, core_indices: np.ndarray, shape: tuple[int, ...]
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Build the function that runs on each partition. It is self-contained, so executors do not need this package."""

    def accumulate_batch(
        sums: np.ndarray,
        label: np.ndarray,
        weight: np.ndarray,
        dense: np.ndarray,
        term_indices: np.ndarray,
    ) -> None:
        coefficients, direction = broadcast_vectors.value
        logit = coefficients[: len(dense)] @ dense + coefficients[term_indices].sum(
            axis=0
        )
        probability = (1 + np.tanh(logit / 2)) / 2
        gradient = weight * (probability - label)
        curvature = weight * probability * (1 - probability)
        if direction is None:
            sums[TOTALS, 0] += weight @ (np.logaddexp(0, logit) - label * logit)
            accumulate_hessian(sums, curvature, dense, term_indices)
        else:
            gradient = curvature * (
                direction[: len(dense)] @ dense + direction[term_indices].sum(axis=0)
            )
        sums[SLOPES, : len(dense)] += dense @ gradient
        for indices in term_indices:
            np.add.at(sums[SLOPES], indices, gradient)

    def accumulate_hessian(
        sums: np.ndarray,
        curvature: np.ndarray,
        dense: np.ndarray,
        term_indices: np.ndarray,
    ) -> None:
        """Entries between non-core terms are lumped onto the diagonal, keeping the preconditioner positive definite."""
        core_rows = sums[FIRST_CORE_ROW:]
        num_dense = len(dense)
        weighted_dense = dense * curvature
        term_to_row = np.full(shape[1], -1)
        term_to_row[core_indices] = np.arange(len(core_indices))
        non_core_masks = term_to_row[term_indices] < 0
        non_core_counts = non_core_masks.sum(axis=0)
        sums[TOTALS, 1:2] += np.count_nonzero(non_core_counts > 1)
        core_rows[:num_dense, :num_dense] += weighted_dense @ dense.T
        for indices, is_non_core in zip(term_indices, non_core_masks, strict=True):
            np.add.at(
                sums[DIAGONAL],
                indices[is_non_core],
                (curvature * non_core_counts)[is_non_core],
            )
            for row, values in zip(core_rows, weighted_dense):
                np.add.at(row, indices, values)
            row_offsets = term_to_row[indices[~is_non_core]] * shape[1]
            values = curvature[~is_non_core]
            for other_indices in term_indices:
                np.add.at(
                    core_rows.reshape(-1),
                    row_offsets + other_indices[~is_non_core],
                    values,
                )
        core_rows[num_dense:, :num_dense] = core_rows[
            :num_dense, core_indices[num_dense:]
        ].T

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        for block in (block for blocks in batches for block in blocks.column(0)):
            batch = pa.ipc.open_stream(block.as_py()).read_next_batch()
            label, weight, *dense = (
                column.to_numpy()
                for column in batch.columns
                if column.type == pa.float64()
            )
            term_indices = [
                column.to_numpy()
                for column in batch.columns[len(dense) + 2 :]
                if not column.null_count
            ]
            accumulate_batch(
                sums,
                label,
                weight,
                np.array(dense),
                np.array(term_indices, np.int64).reshape(-1, len(batch)),
            )
        nonzero_indices = np.flatnonzero(sums)
        yield pa.record_batch(
            [nonzero_indices, sums.flat[nonzero_indices]], names=["place", "total"]
        )

    return aggregate_partition
