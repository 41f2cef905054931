"""Nearest-centroid language identification with several centroids per language.

Each text is represented as an L2-normalized TF-IDF vector of hashed character n-grams. Repeated lines are
deduplicated and term counts are square-root scaled so that boilerplate does not dominate. The training texts of each
language are clustered with spherical k-means, giving its scripts and genres their own centroids. A text is assigned
the language of the centroid with the highest cosine similarity.

Short texts score low against every centroid because of sampling noise: with ``n`` n-grams drawn from a language, the
expected similarity is about ``sqrt(n / (n + noise))``, where ``noise`` is estimated per language. A text is rejected
if its similarity is below ``tolerance`` times that value.
"""

import logging
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from leadsieve.functions.expressions import with_columns, literal, project, aggregate_by
from leadsieve.llm.ragged import RaggedArray, concat_ranges
from leadsieve.llm.rows import sample_per_class
from leadsieve.llm.tasks import (
    Columns,
    map_groups,
    map_partitions,
    map_slices,
    slice_batches,
)
from leadsieve.llm.text import (
    CharClass,
    to_code_points,
    kinds,
    lower_case,
    splitmix64,
    words,
)
from leadsieve.runtime import spill

log = logging.getLogger(__name__)

UNDETERMINED = "und"
NGRAM_SIZES = range(2, 5)
FEATURE_BITS = 16
NUM_FEATURES = 1 << FEATURE_BITS

# The 32-bit golden ratio, for multiplicative hashing.
HASH_MULTIPLIER = np.uint32(0x9E3779B1)

SEED_CANDIDATES = 32
CLUSTERING_ITERATIONS = 5

# Clusters below this fraction of a language's texts are dropped, as they are more likely junk than a genre.
MIN_CLUSTER_FRACTION = 0.05

# Centroids are broadcast in blocks of about this size, enough for 256 languages with four centroids each.
BLOCK_BYTES = 256 * 1024 * 1024

# Initial values of the prediction columns, before a text is scored against any centroid.
DEFAULT_PREDICTION = {
    "lang_pred": literal(UNDETERMINED),
    "score": "-1D",
    "rejected": "true",
}


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model. ``centroids`` is a materialized table of (lang, cluster, centroid, noise) with ``size`` rows."""

    idf: np.ndarray
    centroids: DataFrame
    size: int


@dataclass(frozen=True)
class _CentroidBlock:
    """A block of centroids to broadcast.

    ``centroids`` has one unit-norm column per centroid. ``languages`` and ``noise`` have one entry per centroid.
    All are sorted by language.
    """

    idf: np.ndarray
    centroids: np.ndarray
    languages: np.ndarray
    noise: np.ndarray


def fit_language_model(
    labelled_docs: DataFrame,
    centroids_per_language: int = 4,
    max_texts_per_language: int = 1000,
) -> LanguageModel:
    """Fit a model on the ``text`` and ``lang`` columns, ignoring rows with a null language or no letters.

    Document frequencies are computed over all labelled rows. Centroids are fitted in one task per language, on at
    most ``max_texts_per_language`` untruncated texts sampled by a hash of ``doc_id`` and text, then deduplicated.
    The number of languages is unbounded. Empty input produces a model with no languages.
    """
    rows = project(labelled_docs.filter("lang IS NOT NULL"), "doc_id", "text", "lang")
    idf = _inverse_document_frequencies(rows)
    fitted = map_groups(
        sample_per_class(rows, "lang", ["doc_id", "text"], max_texts_per_language),
        ["lang"],
        lambda texts: _fit_language_centroids(texts, idf, centroids_per_language),
        "lang string, cluster int, centroid binary, noise double",
    )
    centroids = spill(fitted)
    return LanguageModel(idf, centroids, centroids.count())


def identify_languages(
    docs: DataFrame, model: LanguageModel, tolerance: float = 0.4
) -> DataFrame:
    """Return (doc_id, lang_pred, score, rejected) for every row, using only its full ``text`` and no shuffle.

    ``score`` is the cosine similarity to the nearest centroid, with ties broken by language in code point order.
    Rejected texts still report that language. If the text is null or has no letters, or the model has no languages,
    the row is labelled ``und``, scored 0 and rejected. Null and duplicate ids are passed through. Empty input returns
    no rows.
    """
    predictions = _add_predictions(
        project(docs, doc_id="bigint(doc_id)", text="text"),
        model,
        tolerance,
        keep_text=False,
    )
    return with_columns(predictions, score="greatest(score, 0)")


def drop_unidentified(
    docs: DataFrame, model: LanguageModel, tolerance: float = 0.4
) -> DataFrame:
    """Drop the rows that :func:`identify_languages` rejects, leaving all columns unchanged.

    If the model has no languages, log a warning and keep every row.
    """
    if not model.size:
        log.warning(
            "No language could be learned, so no document is dropped for its language"
        )
        return docs
    renamed = docs.toDF(
        *(
            name if name == "text" else f"column_{index}"
            for index, name in enumerate(docs.columns)
        )
    )
    return (
        _add_predictions(renamed, model, tolerance, keep_text=True)
        .filter("NOT rejected")
        .drop(*DEFAULT_PREDICTION)
        .toDF(*docs.columns)
    )


def _add_predictions(
    rows: DataFrame, model: LanguageModel, tolerance: float, keep_text: bool
) -> DataFrame:
    """Add the ``DEFAULT_PREDICTION`` columns, then make one pass per centroid block, keeping the best prediction."""
    rows = with_columns(rows, **DEFAULT_PREDICTION)
    num_blocks = math.ceil(model.size * NUM_FEATURES * 4 / BLOCK_BYTES)
    for block_index in reversed(range(num_blocks)):
        table = model.centroids.filter(
            f"pmod(xxhash64(lang), {num_blocks}) = {block_index}"
        ).toArrow()
        broadcast_block = rows.sparkSession.sparkContext.broadcast(
            _to_centroid_block(table, model.idf)
        )
        ddl = (rows if block_index or keep_text else rows.drop("text")).schema.toDDL()
        rows = map_slices(
            rows,
            lambda batch, broadcast_block=broadcast_block: _update_predictions(
                batch, broadcast_block.value, tolerance
            ),
            ddl,
        )
        if block_index:
            rows = spill(rows)
            broadcast_block.destroy()
    return rows if keep_text else rows.drop("text")


def _to_centroid_block(table: pa.Table, idf: np.ndarray) -> _CentroidBlock:
    table = table.sort_by([("lang", "ascending"), ("cluster", "ascending")])
    centroids = RaggedArray.from_binary(table["centroid"], np.float32).values.reshape(
        -1, NUM_FEATURES
    )
    return _CentroidBlock(
        idf, centroids.T.copy(), table["lang"].to_numpy(), table["noise"].to_numpy()
    )


def _ngram_counts(texts: pa.Array) -> tuple[RaggedArray, np.ndarray]:
    """Return each text's hashed n-grams and their counts, after lowercasing and collapsing non-letters to one space."""
    text = to_code_points(texts)
    char_classes = kinds().take(text.values)
    has_letter = np.repeat(
        text.holding(char_classes >= CharClass.LETTER).sums(bool), text.lengths
    )
    in_word = (char_classes >= CharClass.MARK) & has_letter & ~_repeated_line_mask(text)
    symbols = text.holding(
        lower_case().take(text.values) * in_word + np.uint32(1)
    ).keep(in_word | np.roll(in_word, 1))
    hashes = symbols.values * HASH_MULTIPLIER
    features = np.empty((len(symbols.values), len(NGRAM_SIZES)), np.uint32)
    for column in features.T:
        prefix_hashes = np.roll(hashes, 1)
        # Use the hash of a space, treating each text as if it were left-padded with one.
        prefix_hashes[symbols.offsets[:-1][symbols.lengths > 0]] = HASH_MULTIPLIER
        hashes = (
            prefix_hashes ^ prefix_hashes >> np.uint32(15) ^ symbols.values
        ) * HASH_MULTIPLIER
        column[:] = hashes >> np.uint32(32 - FEATURE_BITS)
    return RaggedArray(features.ravel(), symbols.offsets * len(NGRAM_SIZES)).counted()


def _repeated_line_mask(text: RaggedArray) -> np.ndarray:
    """Return a per-character mask of the lines that duplicate an earlier line in the same text."""
    lines = words(text, text.values != ord("\n"))
    first_indices = np.unique(
        lines.hashes.values + splitmix64(lines.hashes.owners()), return_index=True
    )[1]
    starts = np.delete(lines.starts, first_indices)
    ends = np.delete(lines.ends, first_indices)
    is_repeated = np.zeros(len(text.values), bool)
    is_repeated[concat_ranges(starts, ends - starts)] = True
    return is_repeated


def _tfidf_vectors(
    texts: pa.Array, idf: np.ndarray
) -> tuple[RaggedArray, RaggedArray, np.ndarray]:
    """Return the feature indices, L2-normalized TF-IDF weights and n-gram count of each text."""
    features, counts = _ngram_counts(texts)
    weights = np.sqrt(counts, dtype=np.float32) * idf[features.values]
    weights /= np.repeat(
        np.sqrt(features.holding(weights * weights).sums()), features.lengths
    )
    return features, features.holding(weights), features.holding(counts).sums()


def _inverse_document_frequencies(rows: DataFrame) -> np.ndarray:
    """Compute smoothed IDF weights, pre-aggregating per partition. The extra last slot holds the document count."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        doc_freqs = np.zeros(NUM_FEATURES + 1, np.int64)
        for batch in slice_batches(batches, "text"):
            features, _ = _ngram_counts(batch["text"])
            doc_freqs[:-1] += np.bincount(features.values, minlength=NUM_FEATURES)
            doc_freqs[-1] += np.count_nonzero(features.lengths)
        yield {"feature": np.flatnonzero(doc_freqs), "texts": doc_freqs[doc_freqs > 0]}

    partial_counts = map_partitions(
        rows.select("text"), count_partition, "feature bigint, texts bigint"
    )
    totals = aggregate_by(partial_counts, "feature", texts="sum(texts)").toArrow()
    doc_freqs = np.zeros(NUM_FEATURES + 1)
    doc_freqs[totals["feature"].to_numpy()] = totals["texts"].to_numpy()
    return (1 + np.log((1 + doc_freqs[-1]) / (1 + doc_freqs[:-1]))).astype(np.float32)


def _fit_language_centroids(
    texts: pa.Table, idf: np.ndarray, num_clusters: int
) -> Columns:
    distinct_texts = pa.record_batch({"text": texts["text"].unique().sort()})
    vectorized = (
        row
        for batch in slice_batches([distinct_texts], "text")
        for row in zip(*_tfidf_vectors(batch["text"], idf))
    )
    vectors = [
        (features, weights, num_ngrams)
        for features, weights, num_ngrams in vectorized
        if num_ngrams
    ]
    if not vectors:
        return {"lang": [], "cluster": [], "centroid": [], "noise": []}
    assignments = _init_clusters(vectors, num_clusters)
    for _ in range(CLUSTERING_ITERATIONS):
        assignments = _cosine_similarities(
            vectors, _compute_centroids(vectors, assignments)
        ).argmax(axis=1)
    centroids = _compute_centroids(vectors, assignments).T
    noise = _estimate_noise(vectors)
    return {
        "lang": texts["lang"].take([0] * len(centroids)),
        "cluster": range(len(centroids)),
        "centroid": [centroid.tobytes() for centroid in centroids],
        "noise": [noise] * len(centroids),
    }


def _init_clusters(vectors: list[tuple], num_clusters: int) -> np.ndarray:
    """Assign texts to seeds chosen greedily to maximize total similarity, which avoids seeding on outliers."""
    candidates = vectors[:: math.ceil(len(vectors) / SEED_CANDIDATES)]
    similarities = _cosine_similarities(
        vectors, _compute_centroids(candidates, np.arange(len(candidates)))
    )
    seeds = []
    for _ in range(num_clusters):
        best_similarities = similarities[:, seeds].max(axis=1, initial=0, keepdims=True)
        seeds.append(np.maximum(similarities, best_similarities).sum(axis=0).argmax())
    return similarities[:, seeds].argmax(axis=1)


def _cosine_similarities(vectors: Iterable[tuple], centroids: np.ndarray) -> np.ndarray:
    return np.array(
        [
            weights @ centroids.take(features, axis=0)
            for features, weights, *_ in vectors
        ]
    )


def _compute_centroids(vectors: list[tuple], assignments: np.ndarray) -> np.ndarray:
    cluster_sizes = np.bincount(assignments)
    totals = np.zeros((len(cluster_sizes), NUM_FEATURES), np.float32)
    for (features, weights, _), cluster in zip(vectors, assignments):
        np.add.at(totals[cluster], features, weights)
    totals = totals[
        cluster_sizes >= min(MIN_CLUSTER_FRACTION * len(vectors), cluster_sizes.max())
    ]
    return np.ascontiguousarray(totals.T / np.linalg.norm(totals, axis=1))


def _estimate_noise(vectors: list[tuple]) -> float:
    """Return the median per-text noise, measured against the leave-one-out mean to avoid self-similarity bias."""
    vector_sum = np.zeros(NUM_FEATURES)
    for features, weights, _ in vectors:
        vector_sum[features] += weights
    dot_products = np.array(
        [weights @ vector_sum[features] for features, weights, _ in vectors]
    )
    squared_cosines = (dot_products - 1) ** 2 / np.maximum(
        vector_sum @ vector_sum - 2 * dot_products + 1, 1
    )
    ngram_counts = np.array([num_ngrams for _, _, num_ngrams in vectors])
    return float(np.median(ngram_counts * (1 / np.clip(squared_cosines, 1e-6, 1) - 1)))


def _update_predictions(
    batch: pa.RecordBatch, block: _CentroidBlock, tolerance: float
) -> Columns:
    columns = dict(zip(batch.column_names, batch.columns))
    if not len(block.languages):
        return columns
    features, weights, ngram_counts = _tfidf_vectors(batch["text"], block.idf)
    similarities = _cosine_similarities(zip(features, weights), block.centroids)
    nearest = similarities.argmax(axis=1)
    scores = similarities.max(axis=1).astype(np.float64).clip(0, 1)
    rejected = scores * np.sqrt(
        ngram_counts + block.noise[nearest]
    ) < tolerance * np.sqrt(ngram_counts)
    candidate = {
        "lang_pred": block.languages[nearest],
        "score": scores,
        "rejected": rejected,
    }
    current = {name: batch[name].to_numpy(zero_copy_only=False) for name in candidate}
    is_better = np.where(
        scores == current["score"],
        candidate["lang_pred"] < current["lang_pred"],
        scores > current["score"],
    )
    return columns | {
        name: np.where(is_better & (ngram_counts > 0), candidate[name], current[name])
        for name in candidate
    }
