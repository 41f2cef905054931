"""Top-k search of query vectors against all rows of a DataFrame, one bounded block of queries at a time.

The candidate rows are not shuffled. Each query block is broadcast, and every task scans its partition and keeps the
top k results per query. Only those partial results are shuffled.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import DTypeLike
from pyspark.sql import DataFrame

from leadsieve.functions.expressions import (
    with_columns,
    literal,
    project,
    named_struct,
    aggregate_by,
)
from leadsieve.llm.ragged import concat_ranges, run_offsets
from leadsieve.llm.tasks import Columns, map_partitions
from leadsieve.operators.ordering import top_n_per_group
from leadsieve.runtime import spill

# Maximum number of scores a task holds in memory at once.
MAX_SCORES_PER_BATCH = 1 << 18

# Per-query overhead, in vector components, added when sizing blocks to account for the results a task buffers.
QUERY_WEIGHT = 64

# Integer scores that overflow a long are clamped to the int64 minimum or maximum.
INT64_INFO = np.iinfo(np.int64)

BlockSearch = Callable[
    [pa.RecordBatch, Iterator[pa.RecordBatch], int], Iterable[Columns]
]


def quantize_vectors(vectors: DataFrame, steps: int = 256) -> DataFrame:
    """Quantize each finite component x of ``embedding`` to floor(steps * x). Non-finite components become null.

    Raises an error if a quantized component overflows a long.
    """
    scaled = f"{steps} * double(x)"
    overflow_error = f"raise_error({literal(f'Too large for {steps} integer steps per unit: ')} || x)"
    quantized = f"CASE WHEN abs({scaled}) < pow(2, 63) THEN floor({scaled}) WHEN x - x = 0 THEN {overflow_error} END"
    return with_columns(vectors, embedding=f"transform(embedding, x -> {quantized})")


def prepare_vectors(
    vectors: DataFrame, element_type: str, **extra_columns: str
) -> DataFrame:
    """Materialize (id, vector) and ``extra_columns``, dropping rows with nulls or non-finite components.

    Rows are deduplicated by ``vec_id``, keeping the greatest vector.
    """
    df = project(
        vectors,
        id="bigint(vec_id)",
        vector=f"CAST(embedding AS array<{element_type}>)",
        **extra_columns,
    )
    valid_df = df.dropna().filter("forall(vector, x -> x - x = 0)")
    row_struct = named_struct(**{name: name for name in ("vector", *extra_columns)})
    return spill(
        aggregate_by(valid_df, "id", row=f"max({row_struct})").select("id", "row.*")
    )


def blockwise_top_k(
    queries: DataFrame,
    candidates: DataFrame,
    search: BlockSearch,
    key_ddl: str,
    k: int,
    block_values: int,
) -> DataFrame:
    """Return the top ``k`` (id, score) rows per key with their ``rank``, breaking ties by the smaller id.

    ``search`` receives a query block, the batches of a partition and the maximum vector dimension. It yields the key
    columns declared in ``key_ddl``, plus ``id`` and ``score``. Each block and batch holds about ``block_values``
    vector components.
    """
    shapes = [
        aggregate_by(df, rows="count(*)", width="max(size(vector))").first()
        for df in (queries, candidates)
    ]
    dim = max(shape.width or 1 for shape in shapes)
    num_blocks = (
        math.ceil(shapes[0].rows / max(block_values // (dim + QUERY_WEIGHT), 1)) or 1
    )
    ddl = f"{key_ddl}, id bigint, score {candidates.schema['vector'].dataType.elementType.simpleString()}"

    def search_block(block: DataFrame) -> DataFrame:
        broadcast_queries = candidates.sparkSession.sparkContext.broadcast(
            block.toArrow().combine_chunks().to_batches()
        )

        def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            chunk_lists = (
                pa.Table.from_batches([batch]).to_batches(block_values // dim or 1)
                for batch in batches
            )
            for query_batch in filter(len, broadcast_queries.value):
                yield from search(
                    query_batch,
                    (chunk for chunks in chunk_lists for chunk in chunks),
                    dim,
                )

        partial_df = map_partitions(candidates, scan_partition, ddl)
        top_k_df = spill(
            top_n_per_group(
                partial_df, partial_df.columns[:-2], "score DESC, id", k, "rank"
            )
        )
        broadcast_queries.destroy()
        return top_k_df

    return reduce(
        DataFrame.union,
        (
            search_block(queries.filter(f"pmod(hash(id), {num_blocks}) = {i}"))
            for i in range(num_blocks)
        ),
    )


def checked_score_sql(score: str) -> str:
    """Return a SQL expression for an integer score that raises an error if the score overflowed a long."""
    return f"IF({score} IN ({INT64_INFO.min}L, {INT64_INFO.max}L), raise_error('A score does not fit a long'), {score})"


def to_padded_matrix(vectors: pa.Array, dim: int) -> np.ndarray:
    """Return a matrix with one row per vector, zero-padded to ``dim`` columns."""
    values = pc.list_flatten(vectors).to_numpy()
    lengths = pc.list_value_length(vectors).to_numpy()
    padded = np.zeros((len(lengths), dim), values.dtype)
    padded[np.arange(dim) < lengths[:, None]] = values
    return padded


def iter_query_slices(num_queries: int, num_rows: int) -> Iterator[slice]:
    """Yield query slices whose scores against ``num_rows`` rows fit within ``MAX_SCORES_PER_BATCH``."""
    step = max(MAX_SCORES_PER_BATCH // max(num_rows, 1), 1)
    return (slice(start, start + step) for start in range(0, num_queries, step))


class TopKBuffer:
    """Tracks the running top ``k`` (score, id) pairs of many lists. Scores below a list's ``floor`` cannot enter it."""

    def __init__(self, lists: int, k: int, dtype: DTypeLike = np.int64):
        self._scores = np.full(
            (lists, k),
            INT64_INFO.min if np.issubdtype(dtype, np.integer) else -np.inf,
            dtype,
        )
        self._ids = np.zeros((lists, k), np.int64)
        self._filled = np.zeros((lists, k), bool)

    @property
    def floor(self) -> np.ndarray:
        return self._scores[:, -1]

    def offer(self, lists: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        lists, ids, scores = map(
            np.concatenate, zip((lists, ids, scores), self.entries(np.unique(lists)))
        )
        order = np.lexsort((~ids, scores, ~lists))[::-1]
        ranks = concat_ranges(0, np.diff(run_offsets(lists[order])))
        top_indices = order[ranks < self._ids.shape[1]]
        ranks = ranks[ranks < self._ids.shape[1]]
        slots = lists[top_indices], ranks
        self._ids[slots], self._scores[slots], self._filled[slots] = (
            ids[top_indices],
            scores[top_indices],
            True,
        )

    def entries(
        self, lists: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return (list index, id, score) arrays for the given lists, or for all lists by default."""
        lists = np.arange(len(self._ids)) if lists is None else lists
        filled = self._filled[lists]
        return (
            lists[np.nonzero(filled)[0]],
            self._ids[lists][filled],
            self._scores[lists][filled],
        )
