"""Format conversations as token-bounded training windows, using only Spark SQL.

Each turn is rendered as ``<|role|>\\ntext</s>\\n``. Prefix sums of the token counts split a conversation at turn
boundaries. Every window after the first repeats the leading system turn and some recent history. The loss mask
covers only the assistant texts that are new in the window, so each is trained on exactly once.

Special tokens inside a role or text (``<|``, ``|>``, ``<s>``, ``</s>``, ``[INST]``, ``[/INST]``) are escaped with a
backslash after their first character. Those that already have backslashes there get one more, which makes the
escaping reversible and leaves all other text unchanged.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from leadsieve.errors import InputError
from leadsieve.functions.expressions import (
    with_columns,
    literal,
    explode_structs,
    project,
    quoted,
    named_struct,
    aggregate_by,
)
from leadsieve.llm.text import UNSPACED_BLOCKS
from leadsieve.operators.lookups import lookup_join
from leadsieve.operators.ordering import POSITION, rank_rows
from leadsieve.runtime import spill, spill_measured

ROLE_START = "<|"
ROLE_END = "|>\n"
TURN_END = "</s>\n"

# Regular expressions mapping the first character of each special token to the rest of it.
SPECIAL_TOKEN_PATTERNS = {"<": r"\||/?s>", r"\|": ">", r"\[": r"/?INST\]"}

# Fallback when tokenizer counts are missing: a token is up to 16 letters of a word, or any other non-space character.
UNSPACED_SCRIPT_RANGES = "".join(
    rf"\x{{{first:X}}}-\x{{{last:X}}}" for first, last in UNSPACED_BLOCKS
)
TOKEN_ESTIMATE_PATTERN = (
    rf"[a-z[\p{{L}}\p{{M}}\p{{N}}&&[^{UNSPACED_SCRIPT_RANGES}]]]{{1,16}}|\S"
)
TEMPLATE_TOKENS_PER_TURN = 4

DIGEST_COLUMNS = (
    "conv_id",
    "n_turns",
    "turns_sha256",
    "loss_chars",
    "loss_sha256",
    "formatted_chars",
    "n_windows",
)


@dataclass(frozen=True)
class WindowBudget:
    """Size limits for training windows.

    A window has at most ``max_tokens``, unless a single turn plus the system turn exceeds that: turns are never
    truncated. It repeats up to ``history_turns`` earlier turns, provided they fit both the window and
    ``history_tokens``. A conversation longer than ``segment_turns`` is split across tasks at window boundaries,
    which does not affect the resulting windows.
    """

    max_tokens: int = 512
    history_turns: int = 2
    history_tokens: int = 256
    segment_turns: int = 256

    def __post_init__(self) -> None:
        if (
            self.max_tokens < 1
            or self.history_tokens < 0
            or not 0 <= self.history_turns < self.segment_turns
        ):
            raise InputError(
                "A window needs room for tokens, and its history must be shorter than a segment"
            )

    @property
    def block_turns(self) -> int:
        """Number of consecutive turns guaranteed to contain the start of a window."""
        return max(self.segment_turns, self.max_tokens // TEMPLATE_TOKENS_PER_TURN, 2)


def format_conversations(
    turns: DataFrame,
    budget: WindowBudget = WindowBudget(),
    token_counts: str | None = None,
) -> DataFrame:
    """Return one row per window: (conv_id, first_turn, repeated_turns, n_tokens, text, loss_spans).

    ``first_turn`` is the zero-based index of the window's first new turn, and ``repeated_turns`` is the number of
    turns repeated as context. ``loss_spans`` lists the (start, length) of each target in ``text``, in zero-based
    code points.

    Reads ``conv_id``, ``turn``, ``role`` and ``text``, plus the column named by ``token_counts`` where it is not
    null. A null role or text is treated as empty, and rows with a null ``conv_id`` form one conversation. Rows are
    ordered by turn (nulls last), then role, then a hash of the text; duplicates are kept. Empty input yields no
    windows.
    """
    # Segments are never empty. With a plain inline, Spark would check that by formatting each one a second time.
    return format_segments(turns, budget, token_counts).selectExpr(
        "conv_id", "inline_outer(windows)"
    )


def format_segments(
    turns: DataFrame,
    budget: WindowBudget = WindowBudget(),
    token_counts: str | None = None,
) -> DataFrame:
    """Return the windows of :func:`format_conversations`, nested as (conv_id, is_whole, windows).

    A conversation of up to ``segment_turns`` turns yields one row with ``is_whole`` set. A longer one yields one row
    per segment.
    """
    segments = with_columns(
        _split_into_segments(_build_turn_entries(turns, token_counts), budget),
        spans=_window_spans(budget),
    )
    window = named_struct(
        first_turn="first_turn + span.start - carried",
        repeated_turns="pinned + span.start - span.history",
        shown="concat(slice(turns, 1, pinned), "
        "slice(turns, span.history + 1, coalesce(get(spans, n + 1).start, size(turns)) - span.history))",
    )
    windows = _render_windows(f"transform(spans, (span, n) -> {window})")
    return project(
        segments, conv_id="conversation.conv_id", is_whole="is_whole", windows=windows
    )


def parse_windows(windows: DataFrame) -> DataFrame:
    """Parse each window's text, adding its new ``turns`` as (role, text) and its loss ``targets``, both unescaped."""
    return with_columns(
        windows,
        turns=_parse_new_turns("text", "repeated_turns"),
        targets=_extract_targets("text", "loss_spans"),
    )


def conversation_digests(windows: DataFrame) -> DataFrame:
    """Compute :func:`segment_digests` for a table with one row per window. This shuffles all of the text."""
    return segment_digests(
        project(windows, "conv_id", is_whole="false", windows="array(struct(*))")
    )


def segment_digests(segments: DataFrame) -> DataFrame:
    """Compute per-conversation counts and checksums to verify that no turn was lost, altered or trained on twice.

    A single-segment conversation is hashed without shuffling its text. SHA-256 digests cannot be merged, so this
    audit, unlike the formatting, collects the text of a longer conversation into one row.
    """
    parsed = with_columns(
        segments,
        turns=f"flatten(transform(windows, w -> {_parse_new_turns('w.text', 'w.repeated_turns')}))",
        learned=f"array_join(flatten(transform(windows, w -> {_extract_targets('w.text', 'w.loss_spans')})), '')",
    )
    serialized = with_columns(
        parsed,
        said=r"array_join(transform(turns, turn -> concat(turn.role, '\n', turn.text, '\n')), '')",
    )
    aggregated = aggregate_by(
        serialized,
        "conv_id",
        n_turns="sum(size(turns))",
        loss_chars="sum(length(learned))",
        formatted_chars="sum(aggregate(windows, 0L, (total, w) -> total + length(w.text)))",
        n_windows="sum(size(windows))",
        said="max(sha2(said, 256)) FILTER (WHERE is_whole)",
        learned="max(sha2(learned, 256)) FILTER (WHERE is_whole)",
        parts="sort_array(collect_list(struct(windows[0].first_turn, said, learned)) FILTER (WHERE NOT is_whole))",
    )
    digests = with_columns(
        aggregated,
        turns_sha256="coalesce(said, sha2(array_join(parts.said, ''), 256))",
        loss_sha256="coalesce(learned, sha2(array_join(parts.learned, ''), 256))",
    )
    return digests.select(*DIGEST_COLUMNS)


def _build_turn_entries(turns: DataFrame, token_counts: str | None) -> DataFrame:
    provided_count = quoted(token_counts) if token_counts else "NULL"
    sort_key = named_struct(
        missing="turn IS NULL",
        turn="turn",
        role="coalesce(role, '')",
        tie="xxhash64(coalesce(text, ''))",
    )
    tokens = f"bigint(greatest(coalesce({provided_count}, regexp_count(text, {literal(TOKEN_ESTIMATE_PATTERN)})), 0))"
    entry = named_struct(
        key=sort_key,
        text="coalesce(text, '')",
        tokens=f"{tokens} + {TEMPLATE_TOKENS_PER_TURN}",
    )
    return project(turns, conversation=named_struct(conv_id="conv_id"), entry=entry)


def _split_into_segments(entries: DataFrame, budget: WindowBudget) -> DataFrame:
    """Group turns into one row per segment.

    ``turns`` begins with ``carried`` turns from earlier segments; ``pinned`` is 1 if it starts with the system turn.

    A conversation that fits one segment is shuffled once. The turns of a longer one are first numbered across tasks,
    and each segment runs from the first window start in one block of turns to the first window start in the next.
    """
    long_conversations = aggregate_by(
        entries, "conversation", length="count(*)"
    ).filter(f"length > {budget.segment_turns}")
    long_conversations, metrics = spill_measured(
        long_conversations, longest="max(length)"
    )
    with_lengths = lookup_join(entries, long_conversations, ["conversation"], ["entry"])
    assigned = with_columns(
        with_lengths.filter("length IS NULL"),
        turn="0L",
        opens="false",
        home="0L",
        segment="0L",
    )
    if metrics["longest"]:
        ranked = rank_rows(
            with_lengths.filter("length IS NOT NULL"),
            "entry.key",
            within=["conversation"],
        )
        turn_columns = {
            "turn": f"{POSITION} - 1",
            "opens": "turn = 0 AND entry.key.role = 'system'",
        }
        numbered = spill(
            project(
                ranked,
                *with_lengths.columns,
                **turn_columns,
                block=f"turn div {budget.block_turns}",
            )
        )
        with_boundaries = lookup_join(
            numbered,
            _find_first_window_starts(numbered, metrics["longest"], budget),
            ["conversation", "block"],
            ["turn"],
        )
        with_home_segment = with_columns(with_boundaries, home=_segment_index("turn"))
        last_segment = f"IF(opens, (length - 1) div {budget.block_turns}, {_segment_index(f'turn + {budget.history_turns}')})"
        assigned = assigned.union(
            project(
                with_home_segment,
                *assigned.columns[:-1],
                segment=f"explode(sequence(home, {last_segment}))",
            )
        )
    return _collect_segments(assigned).filter("first_turn IS NOT NULL")


def _segment_index(turn: str) -> str:
    return f"block - int(({turn} < cut) IS TRUE) + int(({turn} >= next_cut) IS TRUE)"


def _collect_segments(assigned_turns: DataFrame) -> DataFrame:
    segments = aggregate_by(
        assigned_turns,
        "conversation",
        "segment",
        turns="sort_array(collect_list(entry))",
        carried="int(count_if(home < segment))",
        first_turn="min(IF(home = segment, turn, NULL))",
        opened="bool_or(opens)",
        is_whole="bool_and(length IS NULL)",
    )
    pinned = "int(IF(segment = 0, turns[0].key.role = 'system', opened))"
    return with_columns(segments, pinned=pinned, sums=_prefix_sums("turns.tokens"))


def _find_first_window_starts(
    numbered_turns: DataFrame, max_turns: int, budget: WindowBudget
) -> DataFrame:
    """For each block, find the turn that starts its first window and that of the next block, using only token counts.

    A window's start depends on all earlier windows. Each block therefore maps every possible start of its first
    window to the resulting start in the next block. A parallel prefix scan composes these maps, doubling the
    distance covered on each pass.
    """
    block_size = budget.block_turns
    turn_tokens = with_columns(
        numbered_turns,
        entry=named_struct(key="entry.key", tokens="entry.tokens"),
        home="block",
    )
    last_segment = f"IF(opens, length, turn + {budget.history_turns}) div {block_size}"
    assigned = with_columns(
        turn_tokens, segment=f"explode(sequence(block - 1, {last_segment}))"
    )
    blocks = _collect_segments(
        assigned.filter(f"segment >= 0 AND (segment + 1) * {block_size} < length")
    )
    token_limit = f"sums[{_history_start(budget)}] + {budget.max_tokens} - sums[pinned]"
    token_limits = (
        f"transform(sequence(carried, carried + {block_size - 1}), i -> {token_limit})"
    )
    next_start = "greatest(size(filter(sums, total -> total <= reach)) - 1, carried + n + 1, pinned + 1) - carried"
    exit_offsets = f"""aggregate(
        reverse(transform({token_limits}, (reach, n) -> {next_start})),
        CAST(array() AS array<int>),
        (later, next) -> array_prepend(later, IF(next < {block_size}, later[next - {block_size} + size(later)], next - {block_size})))"""
    transitions = with_columns(blocks, exits=exit_offsets)
    composed = spill(transitions.select("conversation", "segment", "exits"))
    for step in range(max((max_turns - 1) // block_size - 1, 0).bit_length()):
        preceding = project(
            composed, "conversation", entries="exits", segment=f"segment + {1 << step}"
        )
        joined = composed.join(preceding, ["conversation", "segment"], "left")
        composed = spill(
            with_columns(
                joined, exits="coalesce(transform(entries, at -> exits[at]), exits)"
            ).drop("entries")
        )
    start = f"(segment + 1) * {block_size} + exits[0]"
    boundary_structs = named_struct(
        block="segment", cut="NULL", next_cut=start
    ), named_struct(block="segment + 1", cut=start, next_cut="NULL")
    boundaries = composed.selectExpr("conversation", explode_structs(boundary_structs))
    return aggregate_by(
        boundaries, "conversation", "block", cut="max(cut)", next_cut="max(next_cut)"
    )


def _prefix_sums(values: str) -> str:
    """Return SQL for the exclusive prefix sums of an array, followed by its total."""
    return f"aggregate({values}, array(0L), (totals, x) -> array_append(totals, element_at(totals, -1) + x))"


def _fits_in_window(history_start: str, budget: WindowBudget) -> str:
    """Return SQL that checks whether the system turn plus turns ``history_start`` through ``i`` fit in a window."""
    return f"sums[pinned] + sums[i + 1] - sums[{history_start}] <= {budget.max_tokens}"


def _history_start(budget: WindowBudget) -> str:
    """Return SQL for the first turn included after the system turn in a window whose first new turn is ``i``."""
    candidates = (
        f"sequence(greatest(i - {budget.history_turns}, pinned), greatest(i, pinned))"
    )
    return f"filter({candidates}, j -> j >= i OR sums[i] - sums[j] <= {budget.history_tokens} AND {_fits_in_window('j', budget)})[0]"


def _window_spans(budget: WindowBudget) -> str:
    """Return SQL for the start indices of each window's history and new turns.

    Turn ``i`` starts a new window if it does not fit in the current one.
    """
    return f"""aggregate(
        sequence(carried, size(turns) - 1),
        CAST(array() AS array<struct<history: int, start: int>>),
        (found, i) -> IF(
            i > carried AND (i = pinned OR {_fits_in_window("try_element_at(found, -1).history", budget)}),
            found,
            array_append(found, {named_struct(history=_history_start(budget), start="i")})))"""


def _render_windows(windows: str) -> str:
    """Return SQL that replaces the ``shown`` turns of each window in an array with its text and loss mask."""
    turn_parts = named_struct(
        head=f"concat({literal(ROLE_START)}, {_escape('turn.key.role')}, {literal(ROLE_END)})",
        body=_escape("turn.text"),
        target="n >= w.repeated_turns AND turn.key.role = 'assistant'",
    )
    lengths = f"transform(w.pieces, piece -> length(piece.head) + length(piece.body) + {len(TURN_END)})"
    body_span = named_struct(
        start="int(w.starts[n] + length(piece.head))", length="length(piece.body)"
    )
    passthrough_fields = {
        "first_turn": "w.first_turn",
        "repeated_turns": "w.repeated_turns",
    }
    escaped = named_struct(
        **passthrough_fields,
        n_tokens="aggregate(w.shown.tokens, 0L, (total, x) -> total + x)",
        pieces=f"transform(w.shown, (turn, n) -> {turn_parts})",
    )
    with_offsets = named_struct(
        **passthrough_fields,
        n_tokens="w.n_tokens",
        pieces="w.pieces",
        starts=_prefix_sums(lengths),
    )
    rendered = named_struct(
        **passthrough_fields,
        n_tokens="w.n_tokens",
        text=f"array_join(transform(w.pieces, piece -> concat(piece.head, piece.body, {literal(TURN_END)})), '')",
        loss_spans=f"array_compact(transform(w.pieces, (piece, n) -> IF(piece.target, {body_span}, NULL)))",
    )
    return f"transform(transform(transform({windows}, w -> {escaped}), w -> {with_offsets}), w -> {rendered})"


def _parse_new_turns(text: str, repeated_turns: str) -> str:
    role_end = f"instr(piece, {literal(ROLE_END)})"
    turn = named_struct(
        role=_unescape(
            f"substr(piece, {len(ROLE_START) + 1}, {role_end} - {len(ROLE_START) + 1})"
        ),
        text=_unescape(f"substr(piece, {role_end} + {len(ROLE_END)})"),
    )
    raw_turns = f"filter(split({text}, {literal(TURN_END)}, -1), (piece, n) -> n >= {repeated_turns} AND piece != '')"
    return f"transform({raw_turns}, piece -> {turn})"


def _extract_targets(text: str, loss_spans: str) -> str:
    return f"transform({loss_spans}, span -> {_unescape(f'substr({text}, span.start + 1, span.length)')})"


def _escape(text: str) -> str:
    pattern = "|".join(
        rf"{first}(?=\\*+(?:{rest}))" for first, rest in SPECIAL_TOKEN_PATTERNS.items()
    )
    replacement = literal(r"$0\\")
    return f"regexp_replace({text}, {literal(pattern)}, {replacement})"


def _unescape(text: str) -> str:
    lookarounds = "|".join(
        rf"(?<={first}\\)(?=\\*+(?:{rest}))"
        for first, rest in SPECIAL_TOKEN_PATTERNS.items()
    )
    pattern = literal(rf"\\(?:{lookarounds})")
    return f"regexp_replace({text}, {pattern}, '')"
