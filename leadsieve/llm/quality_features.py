"""Feature extraction for the quality classifier: hashed words, text structure statistics and metadata."""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from leadsieve.llm.ragged import RaggedArray
from leadsieve.llm.text import (
    CharClass,
    to_code_points,
    kinds,
    lower_case,
    ngram_hashes,
    words,
)

NUM_WORD_FEATURES = 1 << 16
NUM_METADATA_FEATURES = 1 << 12

# Each statistic ranges from 0 to 1 and is encoded as piecewise-linear ramps, so its effect can be non-linear.
NUM_STATISTICS = 16
RAMPS_PER_STATISTIC = 6

STATISTICS_OFFSET = NUM_WORD_FEATURES + NUM_METADATA_FEATURES
NUM_FEATURES = STATISTICS_OFFSET + NUM_STATISTICS * RAMPS_PER_STATISTIC

PUNCTUATION_CODE_POINTS = [ord(char) for char in ".,;:?'\"()-"]
SENTENCE_END_CODE_POINTS = [ord(char) for char in '.?!"”。']


def extract_document_features(
    texts: pa.Array, metadata: Sequence[np.ndarray]
) -> tuple[RaggedArray, np.ndarray]:
    """Return each document's feature indices and values. ``metadata`` holds one hash per document for each column."""
    text = to_code_points(texts)
    char_classes = kinds().take(text.values)
    tokens = words(
        text.holding(lower_case().take(text.values)), char_classes != CharClass.SPACE
    ).hashes
    word_features, counts = tokens.holding(
        (tokens.values % np.uint64(NUM_WORD_FEATURES)).astype(np.int32)
    ).counted()
    term_frequencies = counts / np.repeat(tokens.lengths, word_features.lengths)
    ramps = np.clip(
        _text_statistics(text, char_classes, tokens)[:, :, None] * RAMPS_PER_STATISTIC
        - np.arange(RAMPS_PER_STATISTIC),
        0,
        1,
    ).reshape(len(text), -1)
    fixed_features = np.column_stack(
        [
            np.broadcast_to(np.arange(STATISTICS_OFFSET, NUM_FEATURES), ramps.shape),
            *(
                NUM_WORD_FEATURES + hashes % NUM_METADATA_FEATURES
                for hashes in metadata
            ),
        ]
    )
    fixed_values = np.hstack([ramps, np.ones((len(text), len(metadata)))])
    row_ends = np.repeat(word_features.offsets[1:], fixed_features.shape[1])
    features = RaggedArray.of_lengths(
        np.insert(word_features.values, row_ends, fixed_features.ravel()),
        word_features.lengths + fixed_features.shape[1],
    )
    return features, np.insert(
        np.sqrt(term_frequencies), row_ends, fixed_values.ravel()
    ).astype(np.float32)


def _text_statistics(
    text: RaggedArray, char_classes: np.ndarray, tokens: RaggedArray
) -> np.ndarray:
    """Return ``NUM_STATISTICS`` values per text. Square roots spread out fractions that are typically near 0."""

    def char_fraction(mask: np.ndarray) -> np.ndarray:
        return text.holding(mask).sums(np.int64) / text.lengths

    lines = words(text, text.values != ord("\n"))
    is_punctuation = np.isin(text.values, PUNCTUATION_CODE_POINTS)
    word_count = np.maximum(tokens.lengths, 1)
    line_count = np.maximum(lines.hashes.lengths, 1)
    distinct_tokens, counts = tokens.counted()

    def line_fraction(mask: np.ndarray) -> np.ndarray:
        return lines.hashes.holding(mask).sums(np.int64) / line_count

    return np.column_stack(
        [
            np.log1p(tokens.lengths) / math.log(50_000),
            np.log(np.maximum(word_count / line_count, 1)) / math.log(1000),
            char_fraction(char_classes != CharClass.SPACE)
            * text.lengths
            / word_count
            / 16,
            char_fraction(char_classes >= CharClass.MARK),
            np.sqrt(char_fraction(char_classes == CharClass.CAPITAL)),
            np.sqrt(char_fraction(char_classes == CharClass.DIGIT)),
            np.sqrt(4 * char_fraction(is_punctuation)),
            np.sqrt(
                2 * char_fraction((char_classes == CharClass.SYMBOL) & ~is_punctuation)
            ),
            line_fraction(
                np.isin(text.values[lines.ends - 1], SENTENCE_END_CODE_POINTS)
            ),
            line_fraction(char_classes[lines.starts] == CharClass.CAPITAL),
            line_fraction(lines.ends - lines.starts < 30),
            _duplicate_fraction(lines.hashes),
            (tokens.lengths - distinct_tokens.lengths) / word_count,
            np.sqrt(distinct_tokens.holding(counts * (counts - 1.0)).sums())
            / word_count,
            _duplicate_fraction(ngram_hashes(tokens, 2)),
            _duplicate_fraction(ngram_hashes(tokens, 5)),
        ]
    )


def _duplicate_fraction(items: RaggedArray) -> np.ndarray:
    return (items.lengths - items.counted()[0].lengths) / np.maximum(items.lengths, 1)
