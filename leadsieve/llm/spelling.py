"""Spelling variant detection: map each word in a corpus to a much more frequent word at edit distance 1.

The vocabulary forms one frequency-vector trie, range-partitioned at sampled paths into sections of bounded size. The
sample only affects how balanced the sections are. Each word starts its depth-first search locally and is shuffled,
as a probe row (``visiting``), to every section that the search enters. A task then builds the trie for a section and
completes the searches of its probe rows.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from leadsieve.errors import InputError
from leadsieve.functions.expressions import (
    with_columns,
    literal,
    explode_structs,
    project,
    named_struct,
    aggregate_by,
)
from leadsieve.llm.frequency_trie import FrequencyTrie, WordBatch, TriePartitioner
from leadsieve.llm.ragged import run_offsets
from leadsieve.llm.rows import ascii_lower
from leadsieve.llm.tasks import (
    Columns,
    Materializer,
    map_partitions,
    map_slices,
    slice_batches,
    workspace,
)
from leadsieve.runtime import spill

# Runs of Latin-1 letters.
WORD_PATTERN = r"[A-Za-z\u00C0-\u00FF]+"

# Fixed cost added to each word's length when sizing sections.
PER_WORD_OVERHEAD = 16
MIN_SECTION_LETTERS = 100_000
SAMPLES_PER_SECTION = 50


@dataclass(frozen=True)
class VariantConfig:
    """Variant detection settings. Eligible words have at least ``min_length`` code points and ``min_count`` occurrences.

    A preferred form must occur at least ``form_ratio`` times as often as its variant. ``section_letters`` controls how
    much of the vocabulary a task holds in memory and never affects the result.
    """

    min_length: int = 5
    min_count: int = 3
    form_ratio: float = 2.0
    section_letters: int = 1_000_000

    def __post_init__(self) -> None:
        if (
            min(self.min_length, self.min_count, self.section_letters) < 1
            or self.form_ratio <= 1
        ):
            raise InputError(
                "Sizes must be positive, and a form more frequent than its variant"
            )


def extract_word_occurrences(docs: DataFrame, pattern: str = WORD_PATTERN) -> DataFrame:
    """Return (doc_id, word) for every match in the full ``text``, with A to Z lowercased. Null text yields no rows."""
    return project(
        docs,
        "doc_id",
        word=f"explode(regexp_extract_all({ascii_lower('text')}, {literal(pattern)}, 0))",
    )


def group_variants(
    occurrences: DataFrame, config: VariantConfig = VariantConfig()
) -> DataFrame:
    """Return (word, form, root, n, n_near, form_n) for each eligible word, given one row per ``word`` occurrence.

    Two words are neighbours if they differ by one inserted, deleted or substituted code point. A word's form is its
    most frequent neighbour, with ties broken by code point order, provided that neighbour meets ``form_ratio``. Its
    root is found by following forms transitively. Null words and other columns are ignored, and duplicate rows are all
    counted. There is no maximum word length. Empty input returns no rows.
    """
    filtered_words = occurrences.select("word").filter(
        f"length(word) >= {config.min_length}"
    )
    with workspace(occurrences.sparkSession, "spelling") as materialize:
        vocabulary = materialize(
            aggregate_by(filtered_words, "word", n="count(*)").filter(
                f"n >= {config.min_count}"
            )
        )
        reversed_pair = named_struct(
            word="other", n="other_n", other="word", other_n="n"
        )
        neighbours = find_single_edit_pairs(
            vocabulary, config.section_letters
        ).selectExpr(explode_structs(["struct(*)", reversed_pair]))
        neighbour_stats = aggregate_by(
            neighbours.unionByName(vocabulary, allowMissingColumns=True),
            "word",
            "n",
            n_near="count(other)",
            best=f"min(struct(-other_n AS rarity, other)) FILTER (WHERE other_n >= {config.form_ratio} * n)",
        )
        words = materialize(
            project(
                neighbour_stats,
                "word",
                "n",
                "n_near",
                form="best.other",
                form_n="-best.rarity",
            )
        )
        with_roots = words.join(
            _resolve_form_roots(words, materialize).hint("merge"), "form", "left"
        )
        with_roots = with_columns(with_roots, root="coalesce(root, form, word)")
        return spill(with_roots.select("word", "form", "root", "n", "n_near", "form_n"))


def find_single_edit_pairs(
    vocabulary: DataFrame, section_letters: int = VariantConfig.section_letters
) -> DataFrame:
    """Return (word, n, other, other_n) once per neighbour pair in a materialized table of distinct, non-null (word, n)."""
    partitioner, num_sections = _partition_vocabulary(vocabulary, section_letters)

    def assign_sections(batch: pa.RecordBatch) -> Columns:
        words = WordBatch(batch["word"])
        probe_rows, probe_sections = partitioner.visits(words)
        rows = batch.take(np.concatenate([np.arange(len(batch)), probe_rows]))
        section_ids = np.concatenate(
            [partitioner.homes(words, batch["draw"].to_numpy()), probe_sections]
        )
        is_probe = np.arange(len(rows)) >= len(batch)
        return {
            "section": section_ids,
            "visiting": is_probe,
            "word": rows["word"],
            "n": rows["n"],
        }

    schema = "section bigint, visiting boolean, word string, n bigint"
    assigned_df = map_slices(
        project(vocabulary, "word", "n", draw="xxhash64(word)"),
        assign_sections,
        schema,
        "word",
    )
    partitioned_df = assigned_df.repartitionById(
        num_sections, assigned_df["section"].cast("int")
    ).sortWithinPartitions("section", "visiting")
    return map_partitions(
        partitioned_df,
        _search_sections,
        "word string, n bigint, other string, other_n bigint",
    )


def _partition_vocabulary(
    vocabulary: DataFrame, section_letters: int
) -> tuple[TriePartitioner, int]:
    """Choose section boundaries from a weighted sample of fixed size per section, collecting only the trie paths."""
    weight_expr = f"(length(word) + {PER_WORD_OVERHEAD})"
    parallelism = vocabulary.sparkSession.sparkContext.defaultParallelism
    total_weight = vocabulary.selectExpr(f"sum({weight_expr})").first()[0] or 1
    num_sections = max(
        math.ceil(total_weight / section_letters),
        min(total_weight // MIN_SECTION_LETTERS, parallelism),
    )
    if num_sections == 1:
        return TriePartitioner(np.empty(0, np.uint64)), num_sections
    sampled_words = vocabulary.filter(
        f"pmod(xxhash64(n, word), {total_weight}) < {num_sections * SAMPLES_PER_SECTION}L * {weight_expr}"
    )

    def compute_paths(batch: pa.RecordBatch) -> Columns:
        return {"path": WordBatch(batch["word"]).paths.view(np.int64)}

    sample = map_slices(
        sampled_words.select("word"), compute_paths, "path bigint", "word"
    ).toArrow()
    paths = np.sort(np.append(sample["path"].to_numpy(), 0).view(np.uint64))
    return (
        TriePartitioner(paths[np.arange(1, num_sections) * len(paths) // num_sections]),
        num_sections,
    )


def _search_sections(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Build a trie from each section's own words, which must come first, then stream its probe rows against it."""
    current_section = build_batch = trie = None
    for (section, is_probe), group in groupby(
        _split_batches_by_section(batches), itemgetter(0)
    ):
        section_batches = (batch for _, batch in group)
        if not is_probe:
            current_section = section
            build_batch = pa.concat_batches(section_batches)
            trie = FrequencyTrie(WordBatch(build_batch["word"]))
        elif section == current_section:
            for probe_batch in slice_batches(section_batches, "word"):
                if matches := list(trie.near(WordBatch(probe_batch["word"]))):
                    probe_rows, build_rows = map(np.concatenate, zip(*matches))
                    left = probe_batch.take(probe_rows)
                    right = build_batch.take(build_rows)
                    yield {
                        "word": left["word"],
                        "n": left["n"],
                        "other": right["word"],
                        "other_n": right["n"],
                    }


def _split_batches_by_section(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple[int, int], pa.RecordBatch]]:
    """Split the batches wherever (section, visiting) changes, yielding each slice with that key."""
    for batch in batches:
        keys = 2 * batch["section"].to_numpy() + batch["visiting"].to_numpy(
            zero_copy_only=False
        )
        for start, end in pairwise(run_offsets(keys)):
            yield divmod(keys[start], 2), batch.slice(start, end - start)


def _resolve_form_roots(words: DataFrame, materialize: Materializer) -> DataFrame:
    """Return (form, root) for forms that are themselves variants. Pointer jumping doubles the hops on each pass.

    The joins run on materialized tables, so adaptive query execution can split the skewed task of a very common root.
    """
    variants = project(words.filter("form IS NOT NULL"), root="form", form="word")
    roots = materialize(
        with_columns(
            variants.join(words.select("form").distinct().hint("merge"), "form"),
            moved="true",
        )
    )
    while not roots.filter("moved").isEmpty():
        pointers = roots.select("form", "root").toDF("root", "next")
        next_hops = roots.filter("moved").join(pointers.hint("merge"), "root", "left")
        updated_roots = project(
            next_hops, "form", root="coalesce(next, root)", moved="next IS NOT NULL"
        )
        roots = materialize(updated_roots.unionByName(roots.filter("NOT moved")))
    return roots.drop("moved")
