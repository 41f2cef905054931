"""Mine hard negatives for contrastive training: rows with a different label that score almost as high as a positive.

Scores are exact integer inner products, computed as float32 matrix products in a residue number system. The first
scan of the corpus finds each anchor's positives, and each positive defines a score window just below its own score.
The second scan selects the top-k rows with a different label in every window. Rows above a window are deliberately
excluded: they are more likely to be mislabelled than to be hard negatives.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import IntegralType

from leadsieve.errors import InputError
from leadsieve.functions.expressions import project, named_struct, aggregate_by
from leadsieve.llm.ragged import RaggedArray
from leadsieve.llm.residues import exact_inner_products, select_moduli, to_residues
from leadsieve.llm.tasks import Columns
from leadsieve.llm.vector_blocks import (
    TopKBuffer,
    blockwise_top_k,
    checked_score_sql,
    to_padded_matrix,
    iter_query_slices,
    prepare_vectors,
)
from leadsieve.runtime import spill

WINDOW_KEYS_SCHEMA = "anchor_id bigint, positive_id bigint, positive_score bigint"


@dataclass(frozen=True)
class MiningConfig:
    """Settings for hard negative mining.

    Each of an anchor's top ``positives`` gets up to ``negatives`` rows scoring between ``percent`` and 100 percent
    of its score. ``block_values`` limits the vector components per side in a task and does not affect results.
    """

    positives: int = 5
    negatives: int = 5
    percent: int = 80
    block_values: int = 1 << 22

    def __post_init__(self) -> None:
        if (
            min(self.positives, self.negatives, self.block_values) < 1
            or not 0 <= self.percent <= 100
        ):
            raise InputError(
                "Counts and sizes must be positive, and the percentage between 0 and 100"
            )


def mine_hard_negatives(
    anchors: DataFrame, corpus: DataFrame, config: MiningConfig = MiningConfig()
) -> DataFrame:
    """Return (anchor_id, positive_id, rank, negative_id, positive_score, negative_score); rank 1 is the top negative.

    Both inputs need ``vec_id``, an integer ``embedding`` and a ``label``; other columns are ignored. Integer labels of
    any width are compared by value. Other labels must have the same type on both sides and are compared by 64-bit hash.

    Negatives are ranked by descending score, with ties broken by the smaller id. A row is skipped if its id, label,
    vector or any component is null. Rows are deduplicated by id, keeping the greatest vector, and an anchor is never
    matched with its own id. Vectors may have any length; shorter ones are zero-padded. A positive with an empty score
    window, such as one with a score below zero, is omitted. Returns no rows if either input is empty. Raises an error
    if a positive's score overflows a long.
    """
    if not all(
        isinstance(df.schema["embedding"].dataType.elementType, IntegralType)
        for df in (anchors, corpus)
    ):
        raise InputError("Exact scores need integer vectors: quantize them first")
    label = _encode_label(anchors, corpus)
    anchors, corpus = (
        prepare_vectors(df, "bigint", label=label) for df in (anchors, corpus)
    )
    search = partial(_top_k_positives, k=config.positives)
    block_values = config.block_values
    positives = blockwise_top_k(
        anchors, corpus, search, "anchor_id bigint", config.positives, block_values
    )
    min_score = f"bigint(ceil(CAST(score AS decimal(19, 0)) * {config.percent} / 100))"
    window = named_struct(
        positive_id="id", lowest=min_score, highest=checked_score_sql("score")
    )
    windows = aggregate_by(
        project(positives, id="anchor_id", window=window),
        "id",
        windows="collect_list(window)",
    )
    anchors, search = spill(anchors.join(windows.hint("merge"), "id")), partial(
        _top_k_negatives, k=config.negatives
    )
    negatives = blockwise_top_k(
        anchors, corpus, search, WINDOW_KEYS_SCHEMA, config.negatives, block_values
    )
    renamed = negatives.withColumnsRenamed(
        {"id": "negative_id", "score": "negative_score"}
    )
    return renamed.select(
        "anchor_id",
        "positive_id",
        "rank",
        "negative_id",
        "positive_score",
        "negative_score",
    )


def _encode_label(anchors: DataFrame, corpus: DataFrame) -> str:
    """Return SQL that encodes the label as a long. Hashed labels need matching types, as the hash depends on the type."""
    anchor_type, corpus_type = (df.schema["label"].dataType for df in (anchors, corpus))
    if isinstance(anchor_type, IntegralType) and isinstance(corpus_type, IntegralType):
        return "bigint(label)"
    if anchor_type != corpus_type:
        raise InputError(
            f"Labels of the types {anchor_type.simpleString()} and {corpus_type.simpleString()} cannot be compared"
        )
    return "IF(label IS NULL, NULL, xxhash64(label))"


class _LabelledVectors:
    """A batch of vectors sorted by label."""

    def __init__(self, batch: pa.RecordBatch, width: int):
        self.batch = batch.sort_by("label")
        self.ids, self.labels = (
            self.batch["id"].to_numpy(),
            self.batch["label"].to_numpy(),
        )
        self.vectors = to_padded_matrix(self.batch["vector"], width)


def _score_tiles(
    anchors: _LabelledVectors,
    batches: Iterator[pa.RecordBatch],
    width: int,
    same_label: bool,
) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (anchor slice, corpus ids, scores, eligibility mask) for each tile of the score matrix.

    With ``same_label``, only the corpus rows within the anchor slice's label range are scored.
    """
    for batch in batches:
        corpus = _LabelledVectors(batch, width)
        moduli = select_moduli(anchors.vectors, corpus.vectors)
        anchor_residues = to_residues(anchors.vectors, moduli)
        corpus_residues = to_residues(corpus.vectors, moduli)
        for anchor_slice in iter_query_slices(len(anchors.ids), len(batch)):
            labels = anchors.labels[anchor_slice]
            corpus_slice = slice(None)
            if same_label:
                corpus_slice = slice(
                    np.searchsorted(corpus.labels, labels[0]),
                    np.searchsorted(corpus.labels, labels[-1], "right"),
                )
            ids = corpus.ids[corpus_slice]
            is_eligible = (
                (labels[:, None] == corpus.labels[corpus_slice]) == same_label
            ) & (anchors.ids[anchor_slice, None] != ids)
            yield anchor_slice, ids, exact_inner_products(
                anchor_residues[:, anchor_slice],
                corpus_residues[:, corpus_slice],
                moduli,
            ), is_eligible


def _top_k_positives(
    block: pa.RecordBatch, batches: Iterator[pa.RecordBatch], width: int, k: int
) -> Iterator[Columns]:
    anchors = _LabelledVectors(block, width)
    top_k = TopKBuffer(len(block), k)
    for anchor_slice, ids, scores, is_eligible in _score_tiles(
        anchors, batches, width, same_label=True
    ):
        anchor_idx, corpus_idx = np.nonzero(
            is_eligible & (scores >= top_k.floor[anchor_slice, None])
        )
        top_k.offer(
            anchor_idx + anchor_slice.start,
            ids[corpus_idx],
            scores[anchor_idx, corpus_idx],
        )
    anchor_idx, ids, scores = top_k.entries()
    yield {"anchor_id": anchors.ids[anchor_idx], "id": ids, "score": scores}


def _top_k_negatives(
    block: pa.RecordBatch, batches: Iterator[pa.RecordBatch], width: int, k: int
) -> Iterator[Columns]:
    """Yield the top-k negatives in each score window. A window's lower bound rises as its top-k buffer fills."""
    anchors = _LabelledVectors(block, width)
    positive_ids, min_scores, max_scores = (
        field.to_numpy() for field in anchors.batch["windows"].flatten().flatten()
    )
    windows = RaggedArray.of_lengths(
        np.arange(len(max_scores)), anchors.batch["windows"].value_lengths().to_numpy()
    )
    window_anchors = windows.owners()
    top_k = TopKBuffer(len(max_scores), k)
    for anchor_slice, ids, scores, is_eligible in _score_tiles(
        anchors, batches, width, same_label=False
    ):
        tile_windows = windows.take(
            np.arange(anchor_slice.start, anchor_slice.start + len(scores))
        ).values
        lower_bounds = np.maximum(min_scores[tile_windows], top_k.floor[tile_windows])
        anchor_idx = window_anchors[tile_windows] - anchor_slice.start
        window_scores = scores[anchor_idx]
        window_idx, corpus_idx = np.nonzero(
            is_eligible[anchor_idx]
            & (lower_bounds[:, None] <= window_scores)
            & (window_scores <= max_scores[tile_windows, None])
        )
        top_k.offer(
            tile_windows[window_idx],
            ids[corpus_idx],
            window_scores[window_idx, corpus_idx],
        )
    window_idx, ids, scores = top_k.entries()
    positive_columns = {
        "positive_id": positive_ids[window_idx],
        "positive_score": max_scores[window_idx],
    }
    yield {
        "anchor_id": anchors.ids[window_anchors[window_idx]],
        **positive_columns,
        "id": ids,
        "score": scores,
    }
