"""Mix sources to target weights using systematic sampling.

A source's target divided by its size is the expected number of copies of each of its documents. These values are
accumulated into a per-source cumulative sum with a single random offset, and a document is emitted once for each
integer that its interval of the sum crosses. Each document therefore appears its expected number of times, rounded up
or down. Sorting by size keeps a source's sampled word count within the length of its longest document of the target.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from leadsieve.errors import InputError
from leadsieve.functions.expressions import (
    with_columns,
    case_when,
    literal,
    literal_list,
    project,
    named_struct,
    aggregate_by,
)
from leadsieve.llm.rows import row_key
from leadsieve.operators.lookups import lookup_join
from leadsieve.operators.ordering import POSITION, ROWS_BEFORE, ROWS_THROUGH, rank_rows
from leadsieve.runtime import checkpoint, spill
from leadsieve.settings import Setting

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Expected copies are summed in exact fixed-point arithmetic, so results do not depend on partitioning.
FIXED_POINT_SCALE = 10**12
FIXED_POINT_TYPE = "decimal(19, 0)"

DOCUMENT_KEY = row_key("source IS NULL", "source", "text")

# Cumulative sums are computed in slices regardless of corpus size, so a large source never ends up in a single task.
UNSLICED_DOCUMENTS = Setting("spark.leadsieve.llm.unslicedDocuments", 0)


@dataclass(frozen=True)
class MixConfig:
    """Source weights and size limits for a mix.

    ``weights`` maps sources to weights, and unlisted sources are excluded. If it is a sequence, weights are assigned
    round-robin to the sources in code point order, nulls last. The mix has ``volume`` times the corpus word count.
    Each source is capped at ``max_epochs`` epochs, and any excess is redistributed to the other sources by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float] = (1, 2, 3)
    volume: float = 1.0
    max_epochs: float = 3.0
    seed: int = 0

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.volume, self.max_epochs) < 0:
            raise InputError(
                "A mix needs weights, and neither they nor its volume or epochs may be negative"
            )


def build_mix_plan(docs: DataFrame, config: MixConfig = MixConfig()) -> DataFrame:
    """Return (doc_id, size, source_size, target, taken, copies, source) for each row of ``docs``. Sizes are in words.

    Reads ``doc_id``, ``source`` and the full ``text``. Documents are never truncated, regardless of length. Null or
    blank text has size 0, a null source is treated as its own source, and a source with no words yields no copies.
    Documents of equal size are ordered by id. Rows that are duplicates on these three columns count as separate
    documents, even with a null id. Empty input returns an empty plan. The result is deterministic.
    """
    plan = with_columns(
        _compute_sampling_offsets(docs, config), copies=_copy_count("equals_before")
    )
    columns = {
        "source_size": "source_size",
        "target": "target",
        "taken": "copies * size",
        "copies": "copies",
    }
    return project(
        plan, doc_id="key.doc_id", size="size", **columns, source="origin.source"
    )


def mix_documents(docs: DataFrame, config: MixConfig = MixConfig()) -> DataFrame:
    """Repeat each row of ``docs``, with all its columns, as many times as :func:`build_mix_plan` specifies.

    The plan has as many rows as the corpus, so it needs a shuffle join. Rows with duplicate keys are ranked by a
    hash of their other columns. The ranking is distributed because a key may have many duplicates.
    """
    first_per_key = _compute_sampling_offsets(docs, config).filter(
        f"equals_before = 0 AND (equals > 1 OR {_copy_count('0')} > 0)"
    )
    plan = spill(first_per_key.select("key", "equals", "expected", "phase"))
    keyed_docs = project(docs, row="struct(*)", key=DOCUMENT_KEY)
    duplicate_keys = plan.filter("equals > 1")
    sampled = keyed_docs.join(
        project(plan.filter("equals = 1"), "key", copies=_copy_count("0")), "key"
    ).select("row", "copies")
    if not duplicate_keys.isEmpty():
        duplicates = with_columns(
            keyed_docs.join(duplicate_keys, "key"),
            serial="monotonically_increasing_id()",
        )
        ranked = rank_rows(
            duplicates,
            "xxhash64(to_json(row))",
            ["serial"],
            within=["key"],
            single_sort=UNSLICED_DOCUMENTS,
        )
        sampled = sampled.union(
            project(ranked, "row", copies=_copy_count(f"{POSITION} - 1"))
        )
    return sampled.selectExpr("inline(array_repeat(row, int(copies)))")


def _compute_sampling_offsets(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each row's ``expected`` copies, in fixed point, and its offset in its source's cumulative sum.

    Duplicate rows form a contiguous group of ``equals`` rows, and ``phase`` is the fixed-point fractional part of the
    group's starting offset. No text is shuffled or materialized.
    """
    word_count = f"bigint(coalesce(regexp_count(text, {literal(WORD_PATTERN)}), 0))"
    columns = {
        "key": DOCUMENT_KEY,
        "origin": named_struct(source="source"),
        "size": word_count,
    }
    doc_sizes = checkpoint(
        project(docs, **columns, serial="monotonically_increasing_id()")
    )
    sources = aggregate_by(doc_sizes, "origin", source_size="sum(size)")
    expected_copies = with_columns(
        lookup_join(doc_sizes, _with_targets(sources, config), ["origin"], ["serial"]),
        expected=f"CAST(coalesce(try_divide(target, source_size), 0) * {FIXED_POINT_SCALE} AS {FIXED_POINT_TYPE})",
    )
    sort_key = named_struct(size="size", key="key")
    weights = {"sum": "expected"}
    cumulative = rank_rows(
        expected_copies,
        sort_key,
        ["serial"],
        within=["origin"],
        weights=weights,
        single_sort=UNSLICED_DOCUMENTS,
    )
    offset = f"pmod(xxhash64({config.seed}L, origin), {FIXED_POINT_SCALE})"
    return with_columns(
        cumulative,
        equals=f"{ROWS_THROUGH} - {ROWS_BEFORE}",
        equals_before=f"{POSITION} - 1 - {ROWS_BEFORE}",
        phase=f"bigint((sum_through - equals * expected + {offset}) % {FIXED_POINT_SCALE})",
    )


def _copy_count(duplicate_index: str) -> str:
    """Build SQL for a row's copy count: the number of integers that its interval of the cumulative sum crosses."""
    return f"((phase + ({duplicate_index}) * expected) % {FIXED_POINT_SCALE} + expected) div {FIXED_POINT_SCALE}"


def _with_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Set targets by water-filling: raise the words per unit weight until uncapped sources absorb the excess."""
    weighted = checkpoint(
        with_columns(
            _with_weights(sources, config),
            cap=f"{literal(float(config.max_epochs))} * source_size",
        )
    )
    level = 0.0
    while True:
        is_capped = f"cap <= {literal(level)} * weight"
        remaining_words = f"{literal(float(config.volume))} * sum(source_size) - sum(IF({is_capped}, cap, 0))"
        next_level = (
            aggregate_by(
                weighted,
                level=f"try_divide({remaining_words}, sum(IF({is_capped}, 0, weight)))",
            )
            .first()
            .level
        )
        if next_level is None or next_level <= level:
            return project(
                weighted,
                "origin",
                "source_size",
                target=f"least(cap, {literal(level)} * weight)",
            )
        level = next_level


def _with_weights(sources: DataFrame, config: MixConfig) -> DataFrame:
    if isinstance(config.weights, Mapping):
        cases = (
            (f"origin.source <=> {literal(name)}", literal(float(value)))
            for name, value in config.weights.items()
        )
        return with_columns(sources, weight=case_when(cases, "0D"))
    ranked = rank_rows(
        sources, named_struct(missing="origin.source IS NULL", source="origin.source")
    )
    weight = f"array({literal_list(map(float, config.weights))})[int(({POSITION} - 1) % {len(config.weights)})]"
    return project(ranked, "origin", "source_size", weight=weight)
