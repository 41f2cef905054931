"""Read and write CSV records as raw text, regardless of headers or malformed content.

Spark's CSV reader detects record boundaries at LF, CRLF or CR outside quotes. To do so it must read each file from
the start in a single task. If every text line is one record, the file is splittable and can be read in parallel.
Callers can declare this with ``single_line``; otherwise a scan of the lines may confirm it. For large files with
multiline fields, see :mod:`leadsieve.sources.split_records`.
"""

import uuid
from collections.abc import Callable, Sequence
from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameReader, SparkSession

from leadsieve.errors import InputError
from leadsieve.functions.csv_fields import (
    malformed_reason,
    has_unquoted_line_break,
    has_unclosed_quote,
    split_records,
    has_runaway_quote,
)
from leadsieve.functions.expressions import (
    function_call,
    with_columns,
    literal_list,
    project,
    aggregate_by,
)
from leadsieve.operators.lookups import lookup_join
from leadsieve.runtime import checkpoint
from leadsieve.sources import files
from leadsieve.sources.tables import create_local_table

CSV_GLOB = "*.[cC][sS][vV]"

# Spark's defaults would escape with a backslash and trim whitespace.
CSV_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Far above Spark's default, so that a non-tabular file, such as single-line JSON, does not fail the scan.
MAX_FIELDS = 1 << 22


def find_suspect_lines(
    spark: SparkSession, paths: Sequence[str], width: int = 0, pattern: str = "*"
) -> DataFrame:
    """Return the text lines that may not be complete records (of at most ``width`` fields, if given).

    Each file is scanned in parallel. A multiline field leaves an unclosed quote on its first line, so a file without
    such lines is splittable. Blank lines are also suspect, because Spark's readers disagree on which ones to skip.
    """
    is_malformed = (
        f"{malformed_reason('value', width)} IS NOT NULL"
        if width
        else has_unclosed_quote("value")
    )
    lines_df = spark.read.options(pathGlobFilter=pattern).text(list(paths))
    return lines_df.filter(rf"{is_malformed} OR value RLIKE r'\A[\x00-\x20]*+\z'")


def is_well_formed_csv(
    spark: SparkSession, path: str, width: int, single_line: bool = False
) -> bool:
    """Check that Spark's CSV reader can parse the input directly: no malformed records or mixed line endings.

    The multiline reader infers the line separator from a file's first line ending. Any other line ending either
    merges two records or ends up inside a field.
    """
    if single_line:
        return (
            spark.read.text(path)
            .filter(f"{malformed_reason('value', width)} IS NOT NULL")
            .isEmpty()
        )
    last_field = function_call(
        "coalesce", (f"field_{index}" for index in reversed(range(width)))
    )
    error_conditions = (
        has_runaway_quote("text"),
        has_unquoted_line_break("text"),
        f"{malformed_reason('text', width)} IS NOT NULL",
        rf"""endswith({last_field}, '\r') AND NOT endswith(text, '\r"')""",
    )
    return (
        not _read_raw_records(spark.read, [path], width)
        .selectExpr(f"count_if({' OR '.join(error_conditions)})")
        .first()[0]
    )


def scan_records(
    spark: SparkSession,
    paths: Sequence[str],
    single_line: bool = False,
    pattern: str = "*",
    only: str = "true",
) -> DataFrame:
    """Return (file_name, split, at, line) for each record in the files matching ``pattern``.

    ``at`` increments within a split. Lines merged by a stray quote are split apart again, so only the line containing
    the quote is malformed. Mixed line endings are supported. ``only`` is a predicate on ``_metadata``; files that do
    not match it are pruned without being opened.
    """
    reader = spark.read.options(pathGlobFilter=pattern)
    if single_line:
        raw_df = reader.text(list(paths))
        line_expr = "value"
    else:
        raw_df = _read_raw_records(reader, paths)
        line_expr = f"explode({split_records('text')})"
    name_expr = "url_decode(replace(_metadata.file_name, '+', '%2B'))"
    records_df = project(
        raw_df.filter(only),
        file_name=name_expr,
        split="_metadata.file_block_start",
        line=line_expr,
    )
    # Only ID differences within a split are used, and those are stable across task retries.
    return with_columns(records_df, at="monotonically_increasing_id()")


def numbered(
    scanned: DataFrame, store: Callable[[DataFrame], DataFrame] = checkpoint
) -> DataFrame:
    """Materialize the output of :func:`scan_records` and return it as (file_name, line_no, line).

    ``line_no`` starts at 1 in each file and is assigned without shuffling the records. Empty lines are numbered only
    in a ``single_line`` scan, where ``line_no`` is the physical line number.
    """
    materialized_df = store(scanned)
    splits_df = aggregate_by(
        materialized_df, "file_name", "split", last="max(at)", records="count(*)"
    )
    cumulative_count = "sum(records) OVER (PARTITION BY file_name ORDER BY split)"
    offsets_df = project(
        splits_df, "file_name", "split", shift=f"{cumulative_count} - last"
    )
    joined_df = lookup_join(materialized_df, offsets_df, ["file_name", "split"], ["at"])
    return project(joined_df, "file_name", line_no="at + shift", line="line")


def read_records(
    spark: SparkSession, path: str, single_line: bool = False
) -> DataFrame:
    """Read the :func:`numbered` records of a CSV file or a directory of CSV files.

    Every file also gets a placeholder row with ``line_no`` 0 and a null ``line``. Only files flagged by
    :func:`find_suspect_lines` are read in a single task; with ``single_line``, all files are treated as splittable.
    """
    prefix = uuid.uuid4().hex
    pattern = CSV_GLOB if files.is_folder(spark, path) else "*"
    paths = list(
        filter(
            None,
            [
                files.require_exists(spark, path),
                files.copy_hidden_files(spark, path, CSV_GLOB, prefix),
            ],
        )
    )
    scanned_df = (
        scan_records(spark, paths, True, pattern=pattern)
        if single_line
        else _scan_by_file(spark, paths, pattern)
    )
    placeholder_rows = [
        (unquote(uri.rpartition("/")[2]), 0, None) for uri in scanned_df.inputFiles()
    ]
    records_df = numbered(scanned_df).union(
        create_local_table(
            spark, placeholder_rows, "file_name string, line_no bigint, line string"
        )
    )
    return with_columns(records_df, file_name=f"replace(file_name, '{prefix}', '')")


def write_records(records: DataFrame, folder: str) -> None:
    """Overwrite ``folder`` with one file per ``file_name``, each written by a single task.

    ``records`` must be a materialized DataFrame of (file_name, line_no, line).
    """
    spark = records.sparkSession
    keyed_df = with_columns(records, file="md5(file_name)")
    names_by_key = dict(keyed_df.select("file", "file_name").distinct().collect())
    if invalid_names := [
        name
        for name in names_by_key.values()
        if not name.strip(".") or {"/", ":"} & set(name)
    ]:
        raise InputError(f"{invalid_names[0]!r} cannot be the name of a file")
    sorted_df = (
        keyed_df.repartition("file")
        .sortWithinPartitions("file", "line_no")
        .select("file", "line")
    )
    sorted_df.write.partitionBy("file").mode("overwrite").text(
        files.require_replaceable(spark, folder)
    )
    files.rename_partitions_to_files(
        spark, folder, {f"file={key}": name for key, name in names_by_key.items()}
    )


def _scan_by_file(spark: SparkSession, paths: Sequence[str], pattern: str) -> DataFrame:
    scan = partial(scan_records, spark, paths, pattern=pattern)
    suspect_files = (
        find_suspect_lines(spark, paths, pattern=pattern)
        .select("_metadata.file_name")
        .distinct()
        .collect()
    )
    if not suspect_files:
        return scan(single_line=True)
    is_suspect = (
        f"_metadata.file_name IN ({literal_list(name for (name,) in suspect_files)})"
    )
    return scan(single_line=True, only=f"NOT {is_suspect}").union(scan(only=is_suspect))


def _read_raw_records(
    reader: DataFrameReader, paths: Sequence[str], width: int = 0
) -> DataFrame:
    """Capture the raw text of each record through the CSV reader's corrupt record column.

    To force a schema mismatch, the ``width`` string fields are followed by a date field whose format never matches.
    Passing the header's width makes the scan three times as fast, but records with more fields may then lose the
    text of the extra fields.
    """
    sentinel = uuid.uuid4().hex
    fields_ddl = "".join(f"field_{index} string, " for index in range(width))
    reader = reader.options(
        dateFormat=f"'{sentinel}'",
        nullValue=sentinel,
        enableDateTimeParsingFallback=False,
    )
    reader = reader.options(
        multiLine=True, columnPruning=False, maxColumns=MAX_FIELDS, **CSV_DIALECT
    )
    parsed_df = reader.csv(
        list(paths),
        f"{fields_ddl}never date, text string",
        columnNameOfCorruptRecord="text",
    )
    return with_columns(
        parsed_df, text=f"coalesce(text, string(never), repeat(',', {width}))"
    )
