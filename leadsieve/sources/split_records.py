"""Read large CSV files with multiline fields using multiple tasks per file.

The files are read as text lines. Each line containing a quote is evaluated for both possible start states: outside
and inside a quoted field. Propagating the quote state across lines identifies the first and last line of each
multiline record. A further pass selects the lines of those records, the headers and any irregular lines. Only these
are shuffled, reassembled and validated.
"""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from leadsieve.functions.csv_fields import (
    malformed_reason,
    fields,
    has_unquoted_line_break,
    has_unclosed_quote,
    has_runaway_quote,
)
from leadsieve.functions.expressions import (
    with_columns,
    literal_list,
    project,
    aggregate_by,
)
from leadsieve.operators.lookups import lookup_join
from leadsieve.operators.ordering import POSITION, rank_rows
from leadsieve.runtime import spill
from leadsieve.settings import WHOLE_FILE_BYTES
from leadsieve.sources import files
from leadsieve.sources.records import numbered

LINES_PER_BLOCK = 128

# Quote state is propagated within chunks of this many lines, and then across the chunks of each file.
LINES_PER_STRETCH = 1 << 16

# Number of leading bytes searched for a file's first line ending.
HEAD_BYTES = 64 * 1024

# Lines are split on LF, so CRLF lines still have a trailing CR.
STRIP_LINE_ENDING = r"IF(endswith(line, '\r'), left(line, length(line) - 1), line)"


def split_records(
    spark: SparkSession, path: str, header: Sequence[str]
) -> DataFrame | None:
    """Return (file_name, line_no, line) for each data record, or None if the files must be read without splitting.

    Returns None if all files are small, if lines end in a bare CR, or if a record is malformed or whitespace-only.
    """
    large_files = (
        files.list_data_files(spark, path)
        .filter(f"length > {WHOLE_FILE_BYTES.get(spark)}")
        .select("path")
        .collect()
    )
    if not large_files or not all(
        re.match(rb"[^\r\n]*\r?\n", files.read_first_bytes(spark, row.path, HEAD_BYTES))
        for row in large_files
    ):
        return None
    scanned_df = project(
        spark.read.text(path, lineSep="\n"),
        file_name="_metadata.file_path",
        split="_metadata.file_block_start",
        line="value",
        at="monotonically_increasing_id()",
    )
    lines_df = _with_record_starts(numbered(scanned_df, spill))
    needs_validation = f"start IS NOT NULL OR line_no = 1 OR {_is_irregular_expr(STRIP_LINE_ENDING, len(header))}"
    assembled_df = _assemble_records(lines_df.filter(needs_validation))
    header_mismatch = (
        f"line_no = 1 AND {fields('line')} != array({literal_list(header)})"
    )
    if not assembled_df.filter(
        f"{_is_irregular_expr('line', len(header))} OR {header_mismatch}"
    ).isEmpty():
        return None
    single_line_df = project(
        lines_df.filter("start IS NULL"), "file_name", "line_no", line=STRIP_LINE_ENDING
    )
    return single_line_df.union(assembled_df).filter("line_no > 1 AND line != ''")


def _is_irregular_expr(record: str, width: int) -> str:
    """Return a SQL predicate for text that is malformed, contains multiple records, or is whitespace-only."""
    conditions = (
        has_runaway_quote(record),
        has_unquoted_line_break(record),
        f"{malformed_reason(record, width)} IS NOT NULL",
        rf"{record} RLIKE r'\A[\x00-\x20]++\z'",
    )
    return " OR ".join(conditions)


def _with_record_starts(lines: DataFrame) -> DataFrame:
    """Add ``start``, the first line number of the enclosing multiline record, or null for single-line records.

    The n-th multiline record in a file spans quote transitions 2n - 1 to 2n. An unterminated record keeps only its
    first line, which is malformed.
    """
    transitions_df = with_columns(
        rank_rows(_find_quote_transitions(lines), "line_no", within=["file_name"]),
        record=f"({POSITION} + 1) div 2",
    )
    spans_df = aggregate_by(
        transitions_df, "file_name", "record", start="min(line_no)", stop="max(line_no)"
    )
    block_expr = f"line_no div {LINES_PER_BLOCK}"
    span_lines_df = with_columns(
        with_columns(spans_df, line_no="explode(sequence(start, stop))"),
        block=block_expr,
    )
    starts_expr = "map_from_entries(collect_list(struct(line_no, start)))"
    blocks_df = spill(
        aggregate_by(span_lines_df, "file_name", "block", starts=starts_expr)
    )
    joined_df = lookup_join(
        with_columns(lines, block=block_expr),
        blocks_df,
        ["file_name", "block"],
        ["line_no"],
    )
    return project(joined_df, *lines.columns, start="try_element_at(starts, line_no)")


def _find_quote_transitions(lines: DataFrame) -> DataFrame:
    """Return (file_name, line_no) for lines that start outside a quoted field and end inside one, or vice versa."""
    line_states_df = project(
        lines.filter("""contains(line, '"')"""),
        "file_name",
        "line_no",
        stretch=f"line_no div {LINES_PER_STRETCH}",
        from_outside=has_unclosed_quote("line"),
        from_inside=has_unclosed_quote("""('"' || line)"""),
    )
    propagated_df = spill(
        _propagate_quote_state(line_states_df, "file_name, stretch", "line_no")
    )
    end_state_aggs = {
        name: f"max_by({name}, line_no)" for name in ("from_outside", "from_inside")
    }
    chunks_df = _propagate_quote_state(
        aggregate_by(propagated_df, "file_name", "stretch", **end_state_aggs),
        "file_name",
        "stretch",
    )
    start_states_df = project(
        chunks_df, "file_name", "stretch", starts_inside="earlier_from_outside"
    )
    is_transition = "IF(starts_inside, from_inside != earlier_from_inside, from_outside != earlier_from_outside)"
    return (
        lookup_join(
            propagated_df, start_states_df, ["file_name", "stretch"], ["line_no"]
        )
        .filter(is_transition)
        .select("file_name", "line_no")
    )


def _propagate_quote_state(
    pieces: DataFrame, partition_by: str, order: str
) -> DataFrame:
    """Propagate quote state through the ordered text segments of each window partition.

    On input, ``from_outside`` and ``from_inside`` indicate whether a segment ends inside quotes, given the state at
    the start of that segment. On output they are relative to the start of the window partition, and the ``earlier_``
    columns hold the previous segment's values. A segment either ends in the same state for both start states, which
    resets the state, or it preserves or toggles the state.
    """
    window = f"OVER (PARTITION BY {partition_by} ORDER BY {order})"
    parity_df = with_columns(
        pieces, swapped=f"count_if(from_outside AND NOT from_inside) {window} % 2 = 1"
    )
    base_state_df = with_columns(
        parity_df,
        base=f"last(IF(from_outside = from_inside, from_inside != swapped, NULL), true) {window}",
    )
    end_state_df = with_columns(
        base_state_df,
        from_outside="nvl(base, false) != swapped",
        from_inside="nvl(base, true) != swapped",
    )
    return with_columns(
        end_state_df.drop("swapped", "base"),
        earlier_from_outside=f"lag(from_outside, 1, false) {window}",
        earlier_from_inside=f"lag(from_inside, 1, true) {window}",
    )


def _assemble_records(lines: DataFrame) -> DataFrame:
    """Concatenate lines into records, keyed by their first line number and without the trailing line ending.

    ``lines`` must include the header lines.
    """
    fragments_df = project(
        lines,
        "file_name",
        piece="struct(line_no, line)",
        line_no="coalesce(start, line_no)",
    )
    record_expr = r"array_join(sort_array(collect_list(piece)).line, '\n')"
    records_df = spill(
        aggregate_by(fragments_df, "file_name", "line_no", line=record_expr)
    )
    is_crlf = r"endswith(substring_index(line, '\n', 1), '\r')"
    line_endings_df = project(
        records_df.filter("line_no = 1"), "file_name", is_crlf=is_crlf
    )
    # Normalize the file's line separator to LF inside fields, matching Spark's multiline reader.
    normalized_line = r"IF(is_crlf, replace(line, '\r\n', '\n'), line)"
    records_df = with_columns(
        lookup_join(records_df, line_endings_df, ["file_name"], ["line_no"]),
        line=normalized_line,
    )
    return project(records_df, "file_name", "line_no", line=STRIP_LINE_ENDING)
