"""Detect documents that contain a benchmark item, even if it was reformatted, lightly edited or reordered.

1. A seed is a word n-gram of the minimum tile length, or the whole item if that is shorter. The corpus is scanned
   once against a Bloom filter of the benchmark's seeds. Only words inside candidate seeds are kept, and these form
   the document's excerpt.
2. Excerpts are joined to items on their seeds. Prefix filtering excludes an item's most frequent seeds from the join
   as long as they alone cannot reach the coverage threshold, so a common phrase does not cause a cross join.
3. Each candidate pair is verified by greedy string tiling. The document is contaminated if the tiles cover enough of
   the item.

The first two steps produce no false negatives. Only the Bloom filter, whose size is bounded, is broadcast.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from leadsieve.errors import InputError
from leadsieve.functions.expressions import with_columns, literal, project, aggregate_by
from leadsieve.llm.ragged import RaggedArray
from leadsieve.llm.rows import row_key, join_on_row_key
from leadsieve.llm.string_tiling import greedy_string_tiling
from leadsieve.llm.tasks import (
    Columns,
    Materializer,
    map_partitions,
    map_slices,
    workspace,
)
from leadsieve.llm.text import (
    CharClass,
    WordHashes,
    to_code_points,
    kinds,
    lower_case,
    ngram_hashes,
    splitmix64,
    count_remaining_tokens,
    unspaced,
    words,
)
from leadsieve.runtime import spill

DOCUMENT_KEY_TYPE = "struct<doc_id: bigint, content: bigint>"
ITEM_KEY_TYPE = "struct<item_id: bigint, content: bigint>"
TILES_TYPE = "array<struct<item_word: int, words: int, start: int, end: int>>"

# A benchmark too large for these limits only raises the false positive rate; the join drops the extra candidates.
BLOOM_NUM_HASHES = 4
MAX_BLOOM_WORDS = 1 << 22

# Separates non-adjacent runs of words in an excerpt. Never matches a word hash.
GAP_SENTINEL = np.uint64(0)


@dataclass(frozen=True)
class TilingConfig:
    """Thresholds for matching a document to a benchmark item.

    A tile is a run of at least ``shortest_tile`` shared words, and tiles must cover the fraction ``coverage`` of an
    item's words. An item shorter than a tile must match in full. An item shorter than ``shortest_quote``, such as
    "Yes", occurs in clean text by chance, so it only matches documents that contain no other words.
    """

    shortest_tile: int = 5
    coverage: float = 0.5
    shortest_quote: int = 2

    def __post_init__(self) -> None:
        if (
            min(self.shortest_tile, self.shortest_quote) < 1
            or not 0 < self.coverage <= 1
        ):
            raise InputError(
                "Tiles and quotes need at least one word, and the coverage must be above 0 and at most 1"
            )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, config: TilingConfig = TilingConfig()
) -> DataFrame:
    """Return (doc_id, item_id, coverage, tiles) for every document-item pair that meets the coverage threshold.

    Each tile holds the index of its first word in the item, its word count, and its code point span in the document.
    Words are runs of letters and digits, compared case-insensitively; in scripts without spaces, such as Chinese,
    every character is a word. Reads ``doc_id``, ``item_id`` and the full ``text``, without truncation. A text that is
    null or has no words matches nothing. Rows are deduplicated by id and text; a null id is treated like any other.
    Returns no rows if either input is empty.
    """
    matches = _find_matches(docs, benchmark, config)
    return project(
        matches,
        doc_id="doc.doc_id",
        item_id="item.item_id",
        coverage="coverage",
        tiles="tiles",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: TilingConfig = TilingConfig()
) -> DataFrame:
    """Return the rows that :func:`find_contamination` does not report, with all columns unchanged."""
    contaminated = project(
        _find_matches(docs, benchmark, config), key="doc", value="true"
    ).distinct()
    flagged, flag_column = join_on_row_key(docs, contaminated, "text")
    return flagged.filter(f"{flag_column} IS NULL").drop(flag_column)


def _find_matches(
    docs: DataFrame, benchmark: DataFrame, config: TilingConfig
) -> DataFrame:
    width = config.shortest_tile
    with workspace(docs.sparkSession, "decontamination") as materialize:
        keyed_items = project(
            benchmark, item=row_key("text", id_column="item_id"), text="text"
        ).distinct()
        schema = f"item {ITEM_KEY_TYPE}, item_words binary, width bigint, seeds array<bigint>"
        items = materialize(
            map_slices(
                keyed_items, lambda batch: _extract_item_seeds(batch, width), schema
            )
        )
        bloom_filter = docs.sparkSession.sparkContext.broadcast(
            _build_bloom_filter(items)
        )
        widths = [
            row.width
            for row in items.select("width").filter("width > 0").distinct().collect()
        ]
        schema = f"doc {DOCUMENT_KEY_TYPE}, words binary, starts binary, ends binary, seeds array<bigint>"
        keyed_docs = project(docs, doc=row_key("text"), text="text")
        excerpts = materialize(
            map_slices(
                keyed_docs,
                lambda batch: _extract_candidate_excerpts(
                    batch, widths, config, bloom_filter.value
                ),
                schema,
            )
        )
        doc_seeds = project(excerpts, "doc", seed="explode(seeds)")
        candidate_pairs = materialize(
            doc_seeds.join(
                _select_prefix_filter_seeds(items, doc_seeds, config, materialize),
                "seed",
            )
            .select("doc", "item")
            .distinct()
        )
        sequences = candidate_pairs.join(excerpts.drop("seeds"), "doc").join(
            items.select("item", "item_words"), "item"
        )
        schema = f"doc {DOCUMENT_KEY_TYPE}, item {ITEM_KEY_TYPE}, coverage double, tiles {TILES_TYPE}"
        tiled = map_slices(
            sequences,
            lambda batch: _tile_candidate_pairs(batch, width),
            schema,
            "words",
        )
        return spill(tiled.filter(f"coverage >= {literal(float(config.coverage))}"))


def _words(texts: pa.Array) -> tuple[WordHashes, np.ndarray]:
    """Tokenize a batch, returning its word hashes and the code point offset at which each text starts."""
    code_points = to_code_points(texts)
    lowercased = code_points.holding(lower_case().take(code_points.values))
    return (
        words(
            lowercased,
            kinds().take(code_points.values) >= CharClass.DIGIT,
            unspaced().take(code_points.values),
        ),
        code_points.offsets[:-1],
    )


def _extract_item_seeds(batch: pa.RecordBatch, width: int) -> Columns:
    """Compute the seed starting at each word of each item, or null where too few words remain."""
    tokens = _words(batch["text"])[0].hashes
    widths = np.minimum(tokens.lengths, width)
    is_truncated = count_remaining_tokens(tokens) < np.repeat(widths, tokens.lengths)
    seeds = pa.array(
        ngram_hashes(tokens, width).values.view(np.int64), mask=is_truncated
    )
    seed_lists = pa.ListArray.from_arrays(tokens.offsets.astype(np.int32), seeds)
    return {
        "item": batch["item"],
        "item_words": tokens.to_binary(),
        "width": widths,
        "seeds": seed_lists,
    }


def _bloom_filter_bits(
    seeds: np.ndarray, num_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each seed's word index and bitmask. Its bits share one 64-bit word, so a lookup is one memory read."""
    hashes = splitmix64(seeds)
    bitmasks = np.zeros(len(seeds), np.uint64)
    for probe in range(BLOOM_NUM_HASHES):
        bitmasks |= np.uint64(1) << (hashes >> np.uint64(6 * probe) & np.uint64(63))
    return (seeds & np.uint64(num_words - 1)).view(np.int64), bitmasks


def _build_bloom_filter(items: DataFrame) -> np.ndarray:
    seeds = project(items, seed="explode(array_compact(seeds))")
    num_words = min(1 << (4 * seeds.count()).bit_length(), MAX_BLOOM_WORDS)

    def hash_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            word_indices, bitmasks = _bloom_filter_bits(
                batch["seed"].to_numpy().view(np.uint64), num_words
            )
            yield {"place": word_indices, "bits": bitmasks.view(np.int64)}

    seed_bits = map_partitions(seeds, hash_seeds, "place bigint, bits bigint")
    merged_bits = aggregate_by(seed_bits, "place", bits="bit_or(bits)").toArrow()
    bloom_filter = np.zeros(num_words, np.int64)
    bloom_filter[merged_bits["place"].to_numpy()] = merged_bits["bits"].to_numpy()
    return bloom_filter.view(np.uint64)


def _extract_candidate_excerpts(
    batch: pa.RecordBatch,
    widths: Sequence[int],
    config: TilingConfig,
    bloom_filter: np.ndarray,
) -> Columns:
    """Return one row per document with a candidate seed of any width.

    The word after each run of seeds is kept as a separator, with its hash replaced by ``GAP_SENTINEL``.
    """
    tokenized, text_starts = _words(batch["text"])
    tokens = tokenized.hashes
    remaining = count_remaining_tokens(tokenized.hashes)
    seeds = np.empty((len(remaining), len(widths)), np.uint64)
    is_hit = np.zeros(seeds.shape, bool)
    in_seed = np.zeros(len(remaining), bool)
    for column, width in enumerate(widths):
        seeds[:, column] = ngram_hashes(tokens, width).values
        word_indices, bitmasks = _bloom_filter_bits(seeds[:, column], len(bloom_filter))
        allows_substring_match = width >= min(
            config.shortest_quote, config.shortest_tile
        )
        is_eligible = np.repeat(
            (tokens.lengths == width) | allows_substring_match, tokens.lengths
        )
        hits = np.flatnonzero(
            (bloom_filter[word_indices] & bitmasks == bitmasks)
            & (remaining >= width)
            & is_eligible
        )
        is_hit[hits, column] = in_seed[hits[:, None] + np.arange(width)] = True
    in_excerpt = in_seed | np.roll(in_seed, 1)
    distinct_seeds = (
        RaggedArray(seeds.ravel(), tokens.offsets * len(widths))
        .keep(is_hit.ravel())
        .counted()[0]
    )
    candidate_rows = np.flatnonzero(distinct_seeds.lengths)
    base_offsets = np.repeat(text_starts, tokens.lengths)
    word_columns = {
        "words": np.where(in_seed, tokens.values, GAP_SENTINEL),
        "starts": (tokenized.starts - base_offsets).astype(np.int32),
        "ends": (tokenized.ends - base_offsets).astype(np.int32),
    }
    return {
        "doc": batch["doc"].take(candidate_rows),
        **{
            name: tokens.holding(values)
            .keep(in_excerpt)
            .take(candidate_rows)
            .to_binary()
            for name, values in word_columns.items()
        },
        "seeds": distinct_seeds.holding(distinct_seeds.values.view(np.int64))
        .take(candidate_rows)
        .to_lists(),
    }


def _select_prefix_filter_seeds(
    items: DataFrame,
    doc_seeds: DataFrame,
    config: TilingConfig,
    materialize: Materializer,
) -> DataFrame:
    """Return (item, seed) rows such that any document meeting an item's coverage threshold has one of its seeds.

    Each word is assigned the highest document frequency among the seeds covering it. Words are then taken in
    descending frequency until the threshold is reached. Seeds more frequent than the last word taken can be dropped:
    they lie entirely within the words taken before it, which fall short of the threshold.
    """
    doc_frequencies = materialize(aggregate_by(doc_seeds, "seed", documents="count(*)"))
    positions = items.selectExpr(
        "item", "size(seeds) AS length", "posexplode(seeds) AS (place, seed)"
    )
    with_frequencies = positions.filter("seed IS NOT NULL").join(
        doc_frequencies, "seed", "left"
    )
    word_stats = with_frequencies.unionByName(
        positions.filter("seed IS NULL"), allowMissingColumns=True
    )
    covering_window = (
        f"PARTITION BY item ORDER BY place ROWS {config.shortest_tile - 1} PRECEDING"
    )
    word_stats = with_columns(
        word_stats, commonest=f"coalesce(max(documents) OVER ({covering_window}), 0)"
    )
    word_stats = with_columns(
        word_stats,
        share="row_number() OVER (PARTITION BY item ORDER BY commonest DESC) / length",
    )
    meets_coverage = f"share >= {literal(float(config.coverage))}"
    word_stats = with_columns(
        word_stats,
        bound=f"max(IF({meets_coverage}, commonest, NULL)) OVER (PARTITION BY item)",
    )
    return materialize(
        word_stats.filter("documents <= bound").select("item", "seed").distinct()
    )


def _tile_candidate_pairs(batch: pa.RecordBatch, min_tile_length: int) -> Columns:
    sequences = (
        RaggedArray.from_binary(batch[name], np.uint64)
        for name in ("item_words", "words")
    )
    spans = (
        RaggedArray.from_binary(batch[name], np.int32) for name in ("starts", "ends")
    )
    coverages, tilings = [], []
    for item, excerpt, starts, ends in zip(*sequences, *spans):
        tiles = sorted(
            greedy_string_tiling(item, excerpt, min(min_tile_length, len(item)))
        )
        coverages.append(sum(tile.length for tile in tiles) / len(item))
        tilings.append(
            [
                (item_pos, length, starts[excerpt_pos], ends[excerpt_pos + length - 1])
                for item_pos, excerpt_pos, length in tiles
            ]
        )
    return {
        "doc": batch["doc"],
        "item": batch["item"],
        "coverage": coverages,
        "tiles": tilings,
    }
