"""Exact top-k search by inner product, with a columnar branch and bound.

Each task streams its candidates against a bounded block of queries. A batch of candidates is stored in a vertical
layout, one row per dimension, and scores are accumulated one block of dimensions at a time. The remaining dimensions
contribute at most the product of the two vectors' remaining norms; candidates whose upper bound is below the k-th best
score are pruned, and the survivors are compacted. That threshold carries over between batches, so pruning improves as
the task runs. See Kuffo, Krippner and Boncz, "PDX: A Data Layout for Vector Similarity Search" (2025).
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import IntegralType

from leadsieve.errors import InputError
from leadsieve.functions.expressions import project
from leadsieve.llm.tasks import Columns
from leadsieve.llm.vector_blocks import (
    INT64_INFO,
    TopKBuffer,
    blockwise_top_k,
    checked_score_sql,
    to_padded_matrix,
    iter_query_slices,
    prepare_vectors,
)

# Gathering survivors costs more per pair than a dense product, so compact only once their fraction drops below this.
COMPACTION_THRESHOLD = 0.05

# The initial pruning threshold comes from fully scoring this many of the best partial matches per result.
PROBES_PER_RESULT = 8

# Bounds are widened by this fraction of the maximum possible score, so that rounding errors never prune a result.
ROUNDING_MARGIN = 1e-9


@dataclass(frozen=True)
class SearchConfig:
    """Top-k search settings.

    ``block_values`` limits the vector components per side in a task. Neither it nor ``dimension_block`` affects results.
    """

    k: int = 5
    skip_own_id: bool = True
    dimension_block: int = 8
    block_values: int = 1 << 22

    def __post_init__(self) -> None:
        if min(self.k, self.dimension_block, self.block_values) < 1:
            raise InputError("k and the block sizes must be positive")


def find_top_inner_products(
    queries: DataFrame, candidates: DataFrame, search: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return each query's top ``k`` candidates as (query_id, rank, vec_id, score), breaking ties by lowest ``vec_id``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. Scores are exact longs if both hold
    integers, and doubles otherwise. Components may have any magnitude; only a returned integer score that overflows a
    long is an error. Rows with a null id or vector, or with a null or non-finite component, are skipped. Rows are
    deduplicated by id, keeping the greatest vector. Shorter vectors are zero-padded. The result is empty if either
    input is empty.
    """
    is_integral = all(
        isinstance(df.schema["embedding"].dataType.elementType, IntegralType)
        for df in (queries, candidates)
    )
    queries, candidates = (
        prepare_vectors(df, "bigint" if is_integral else "double")
        for df in (queries, candidates)
    )
    search_fn = partial(_search_partition, search=search)
    top_k_df = blockwise_top_k(
        queries, candidates, search_fn, "query_id bigint", search.k, search.block_values
    )
    return project(
        top_k_df,
        "query_id",
        "rank",
        vec_id="id",
        score=checked_score_sql("score") if is_integral else "score",
    )


def _search_partition(
    block: pa.RecordBatch,
    batches: Iterator[pa.RecordBatch],
    width: int,
    search: SearchConfig,
) -> Iterator[Columns]:
    query_ids = block["id"].to_numpy()
    queries = to_padded_matrix(block["vector"], width)
    top_k = TopKBuffer(len(queries), search.k, queries.dtype)
    for batch in batches:
        candidate_ids = batch["id"].to_numpy()
        candidates = to_padded_matrix(batch["vector"], width)
        layout = VerticalLayout(candidates, search.dimension_block)
        for query_slice in iter_query_slices(len(queries), len(candidate_ids)):
            excluded = (
                query_ids[query_slice, None] == candidate_ids
            ) & search.skip_own_id
            prior_threshold = np.where(
                top_k.floor[query_slice] > INT64_INFO.min,
                top_k.floor[query_slice],
                -np.inf,
            )
            query_idx, candidate_idx = layout.contenders(
                queries[query_slice], excluded, search.k, prior_threshold
            )
            top_k.offer(
                query_idx + query_slice.start,
                candidate_ids[candidate_idx],
                layout.scores(queries[query_slice], query_idx, candidate_idx),
            )
    query_idx, candidate_ids, scores = top_k.entries()
    yield {"query_id": query_ids[query_idx], "id": candidate_ids, "score": scores}


class VerticalLayout:
    """Candidates stored by dimension, in descending order of mean square so that the bounds tighten early."""

    def __init__(self, candidates: np.ndarray, dimension_block: int):
        self._candidates = candidates
        self._order = np.argsort(
            -np.square(candidates, dtype=np.float64).mean(axis=0), kind="stable"
        )
        self._blocks = [
            slice(start, start + dimension_block)
            for start in range(0, len(self._order), dimension_block)
        ]
        self._columns, self._mass = self._vertical(candidates)

    def contenders(
        self,
        queries: np.ndarray,
        excluded: np.ndarray,
        k: int,
        prior_threshold: np.ndarray | float = -np.inf,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the (query, candidate) indices that survive pruning, a superset of each query's top ``k`` with ties.

        Pairs marked in ``excluded`` are never returned. ``prior_threshold`` is each query's k-th best score among
        earlier candidates. A bound that overflows prunes nothing.
        """
        query_columns, tail_norms = self._vertical(queries)
        partial_scores = np.where(excluded, -np.inf, 0.0)
        blocks_done = math.ceil(len(self._blocks) / 2)
        for block in self._blocks[:blocks_done]:
            partial_scores += query_columns[block].T @ self._columns[block]
        threshold = np.maximum(
            self._kth_score_at_least(query_columns, partial_scores, k), prior_threshold
        )
        threshold -= ROUNDING_MARGIN * tail_norms[0] * self._mass[0].max()
        while True:
            active = ~(
                excluded
                | (
                    partial_scores
                    + np.outer(tail_norms[blocks_done], self._mass[blocks_done])
                    < threshold[:, None]
                )
            )
            if (
                blocks_done == len(self._blocks)
                or np.count_nonzero(active) < COMPACTION_THRESHOLD * active.size
            ):
                break
            partial_scores += (
                query_columns[self._blocks[blocks_done]].T
                @ self._columns[self._blocks[blocks_done]]
            )
            blocks_done += 1
        (query_idx, candidate_idx), partial_scores = (
            np.nonzero(active),
            partial_scores[active],
        )
        for next_block, block in enumerate(self._blocks[blocks_done:], blocks_done + 1):
            partial_scores += np.einsum(
                "dp,dp->p",
                query_columns[block, query_idx],
                self._columns[block, candidate_idx],
            )
            active = ~(
                partial_scores
                + tail_norms[next_block, query_idx]
                * self._mass[next_block, candidate_idx]
                < threshold[query_idx]
            )
            query_idx = query_idx[active]
            candidate_idx = candidate_idx[active]
            partial_scores = partial_scores[active]
        return query_idx, candidate_idx

    def scores(
        self, queries: np.ndarray, query_idx: np.ndarray, candidate_idx: np.ndarray
    ) -> np.ndarray:
        """Score the given pairs in the vectors' dtype, falling back to Python integers where int64 could overflow."""
        scores = sum(
            (queries[query_idx, block] * self._candidates[candidate_idx, block]).sum(
                axis=1
            )
            for block in self._blocks
        )
        if scores.dtype == INT64_INFO.dtype:
            for pair in np.flatnonzero(
                self._vertical(queries)[1][0, query_idx] * self._mass[0, candidate_idx]
                > INT64_INFO.max / 2
            ):
                score = queries[query_idx[pair]].astype(object) @ self._candidates[
                    candidate_idx[pair]
                ].astype(object)
                scores[pair] = min(max(score, INT64_INFO.min), INT64_INFO.max)
        return scores

    def _vertical(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the vectors with one row per dimension, and per block the norms of the dimensions from that block on."""
        columns = np.ascontiguousarray(vectors.T[self._order], np.float64)
        squared_norms = [
            *(np.square(columns[block]).sum(axis=0) for block in self._blocks),
            np.zeros(len(vectors)),
        ]
        return columns, np.sqrt(np.cumsum(squared_norms[::-1], axis=0)[::-1])

    def _kth_score_at_least(
        self, query_columns: np.ndarray, partial_scores: np.ndarray, k: int
    ) -> np.ndarray:
        num_probes = min(PROBES_PER_RESULT * k, partial_scores.shape[1])
        if num_probes < k:
            return np.full(len(partial_scores), -np.inf)
        probe_idx = np.argpartition(partial_scores, -num_probes)[:, -num_probes:]
        scores = np.where(
            np.isneginf(np.take_along_axis(partial_scores, probe_idx, 1)), -np.inf, 0.0
        )
        for block in self._blocks:
            scores += np.einsum(
                "dq,dqp->qp", query_columns[block], self._columns[block, probe_idx]
            )
        return np.partition(scores, -k)[:, -k]
