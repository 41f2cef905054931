"""Convert documents to word shingle sets and generate the signatures used to find similar sets.

Selecting the rarest signatures requires shingle frequencies, which are estimated with a fixed-size hash table built
from all texts. The table only determines the signature order, and any order shared by all sets finds every link.
Signatures are therefore computed within each partition, without shuffling any text.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame

from leadsieve.functions.expressions import project, aggregate_by
from leadsieve.llm.part_enum import PartEnum
from leadsieve.llm.ragged import RaggedArray, run_offsets
from leadsieve.llm.rows import row_key
from leadsieve.llm.set_sketches import parity_sketches
from leadsieve.llm.tasks import Columns, map_partitions, map_slices, slice_batches
from leadsieve.llm.text import (
    to_code_points,
    ngram_hashes,
    count_remaining_tokens,
    words,
)

DOCUMENT_KEY_TYPE = "struct<doc_id: bigint, content: bigint>"
PROFILE_SCHEMA = f"""document {DOCUMENT_KEY_TYPE}, n_shingles bigint, digest binary, quorum bigint,
    rare array<bigint>, common array<bigint>"""
CONTENT_SCHEMA = "shingles binary, signatures binary, sketch binary"

# Each task counts shingles in blocks and reports those found in at least MIN_REPEAT_COUNT distinct sets of a block.
SHINGLES_PER_BLOCK = 2_000_000
MIN_REPEAT_COUNT = 3

# The table uses one byte per slot. Only the highest counts are kept, so few rare shingles collide with frequent ones.
NUM_SLOTS = 1 << 22
MAX_LOAD_FACTOR = 1 / 8


def shingle_sets(texts: pa.Array, width: int) -> RaggedArray:
    """Return the sorted, distinct hashes of each text's ``width``-word shingles. A shorter text is a single shingle.

    Words are split on ASCII whitespace, and only A to Z are lowercased.
    """
    text = to_code_points(texts)
    code_points = text.values
    lowercased = code_points + (code_points - np.uint32(ord("A")) < 26) * np.uint32(32)
    tokens = words(
        text.holding(lowercased),
        (code_points != ord(" ")) & (code_points - np.uint32(ord("\t")) > 4),
    ).hashes
    is_complete = count_remaining_tokens(tokens) >= np.repeat(
        np.minimum(tokens.lengths, width), tokens.lengths
    )
    return ngram_hashes(tokens, width).keep(is_complete).counted()[0]


@dataclass(frozen=True)
class SignatureGenerator:
    """Generates shingle sets and signatures from texts. ``levels`` holds the bit length of each slot's count."""

    width: int
    scheme: PartEnum
    levels: Broadcast

    @classmethod
    def for_corpus(cls, docs: DataFrame, width: int, scheme: PartEnum) -> Self:
        slot_counts = map_partitions(
            docs.select("text"),
            lambda batches: _count_repeated_shingles(batches, width),
            "slot int, sets bigint",
        )
        slot_levels = aggregate_by(
            slot_counts, "slot", level="tinyint(length(bin(sum(sets))))"
        ).toArrow()
        levels = np.zeros(NUM_SLOTS, np.int8)
        levels[slot_levels["slot"].to_numpy()] = slot_levels["level"].to_numpy()
        slots_at_or_above = np.cumsum(np.bincount(levels)[::-1])[::-1]
        levels[
            levels < np.count_nonzero(slots_at_or_above > MAX_LOAD_FACTOR * NUM_SLOTS)
        ] = 0
        return cls(width, scheme, docs.sparkSession.sparkContext.broadcast(levels))

    def profiles(self, docs: DataFrame) -> DataFrame:
        """Return one ``PROFILE_SCHEMA`` row per document. Equal sets share a ``digest``, which is null for empty sets.

        A ``rare`` signature contains an infrequent shingle, so it can occur in only a tiny fraction of all sets.
        """
        return map_slices(
            project(docs, document=row_key("text"), text="text"),
            self._profile,
            PROFILE_SCHEMA,
        )

    def contents(self, texts: DataFrame) -> DataFrame:
        """Replace the ``text`` column with the ``CONTENT_SCHEMA`` columns."""
        return map_slices(
            texts,
            self._content,
            f"{texts.drop('text').schema.toDDL()}, {CONTENT_SCHEMA}",
        )

    def _signed(self, texts: pa.Array) -> tuple[RaggedArray, RaggedArray, np.ndarray]:
        sets = shingle_sets(texts, self.width)
        return sets, *self.scheme.signatures(
            sets, self.levels.value[_slot_indices(sets.values)]
        )

    def _profile(self, batch: pa.RecordBatch) -> Columns:
        sets, signatures, levels = self._signed(batch["text"])
        signatures = signatures.holding(signatures.values.view(np.int64))
        return {
            "document": batch["document"],
            "n_shingles": sets.lengths,
            "digest": [
                xxhash.xxh3_128_digest(shingles) if len(shingles) else None
                for shingles in sets
            ],
            "quorum": self.scheme.quorum(sets.lengths),
            "rare": signatures.keep(levels == 0).to_lists(),
            "common": signatures.keep(levels > 0).to_lists(),
        }

    def _content(self, batch: pa.RecordBatch) -> Columns:
        sets, signatures, _ = self._signed(batch["text"])
        content_columns = {
            "shingles": sets,
            "signatures": signatures,
            "sketch": parity_sketches(sets),
        }
        return dict(zip(batch.column_names, batch.columns)) | {
            name: array.to_binary() for name, array in content_columns.items()
        }


def _slot_indices(shingles: np.ndarray) -> np.ndarray:
    return (shingles & np.uint64(NUM_SLOTS - 1)).view(np.int64)


def _count_repeated_shingles(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[Columns]:
    slot_counts = np.zeros(NUM_SLOTS, np.uint32)
    for shingles in _iter_distinct_set_blocks(batches, width):
        shingles.sort()
        repeats = shingles[MIN_REPEAT_COUNT - 1 :][
            shingles[MIN_REPEAT_COUNT - 1 :] == shingles[: 1 - MIN_REPEAT_COUNT]
        ]
        offsets = run_offsets(repeats)
        np.add.at(
            slot_counts,
            _slot_indices(repeats[offsets[:-1]]),
            (np.diff(offsets) + MIN_REPEAT_COUNT - 1).astype(slot_counts.dtype),
        )
    occupied_slots = np.flatnonzero(slot_counts)
    yield {"slot": occupied_slots, "sets": slot_counts[occupied_slots]}


def _iter_distinct_set_blocks(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[np.ndarray]:
    """Yield a partition's shingles in blocks. Sets are deduplicated per block, as duplicates share their signatures."""
    block, block_size = {}, 0
    for batch in slice_batches(batches, "text"):
        sets = shingle_sets(batch["text"], width)
        block.update(zip(sets.sums().tolist(), sets))
        block_size += len(sets.values) + len(sets)
        if block_size >= SHINGLES_PER_BLOCK:
            yield np.concatenate(list(block.values()))
            block, block_size = {}, 0
    if block:
        yield np.concatenate(list(block.values()))
