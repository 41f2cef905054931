"""Read and write CSV files with a header, where quoted fields may contain commas, doubled quotes and line breaks.

By default, Spark's reader truncates records with too many fields, and an unclosed quote consumes the records that
follow it. Each raw record is therefore validated first, and malformed ones either fail the read or are quarantined.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from leadsieve.errors import InputError, MalformedRecordError
from leadsieve.functions.csv_fields import malformed_reason, fields
from leadsieve.functions.expressions import (
    with_columns,
    literal,
    literal_list,
    project,
    quoted,
    aggregate_by,
)
from leadsieve.functions.parsing import null_if_missing
from leadsieve.operators.lookups import lookup_join
from leadsieve.runtime import checkpoint
from leadsieve.sources import files
from leadsieve.sources.records import (
    CSV_DIALECT,
    find_suspect_lines,
    is_well_formed_csv,
    numbered,
    scan_records,
)
from leadsieve.sources.split_records import split_records

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

# Sort key column that restores the row order of the source files.
FILE_ORDER = "_file_order"


def read_header(spark: SparkSession, path: str) -> list[str]:
    """Return the raw header fields, including duplicates, of a CSV file or a directory of files sharing a header."""
    first_row = (
        spark.read.options(multiLine=True, **CSV_DIALECT)
        .csv(files.require_exists(spark, path))
        .first()
    )
    if first_row is None:
        raise InputError(f"No header in {path}")
    return [field or "" for field in first_row]


def read_text_columns(
    spark: SparkSession,
    path: str,
    header: Sequence[str],
    single_line: bool = False,
    rejects_path: str | None = None,
) -> DataFrame:
    """Read every field as a raw string and append ``FILE_ORDER``. A file with a mismatched header fails the read.

    A record with an unclosed quote or more fields than the header also fails the read, unless ``rejects_path`` is
    given: such records are then written there as (file_name, line_no, verdict, line), and the rest are returned.
    A file is split across tasks if every line is verified to be a complete record, if ``single_line`` declares that
    no field contains a line break, or if it is large and regularly quoted. If the header has blank or duplicate
    fields, columns are named by position.
    """
    is_verified_single_line = (
        not single_line and find_suspect_lines(spark, [path], len(header)).isEmpty()
    )
    single_line = single_line or is_verified_single_line
    is_valid_header = (
        all(header)
        and len({name.lower() for name in (*header, FILE_ORDER)}) == len(header) + 1
    )
    column_names = (
        header
        if is_valid_header
        else [f"_c{position}" for position in range(len(header))]
    )
    schema = StructType([StructField(name, StringType()) for name in column_names])
    if rejects_path:
        records = _drop_header_records(
            _read_records_with_verdicts(spark, path, len(header), single_line), header
        )
        rejects = records.filter("verdict IS NOT NULL").select(
            "file_name", "line_no", "verdict", "line"
        )
        write_csv(rejects, files.require_no_overlap(spark, rejects_path, path))
        return _parse_records(records.filter("verdict IS NULL"), schema)
    if not single_line and (records := split_records(spark, path, header)) is not None:
        return _parse_records(records, schema)
    if not (
        is_verified_single_line
        or is_well_formed_csv(spark, path, len(header), single_line)
    ):
        records = _require_well_formed(
            _read_records_with_verdicts(spark, path, len(header), single_line), path
        )
        return _parse_records(_drop_header_records(records, header), schema)
    reader = spark.read.options(
        header=True,
        multiLine=not single_line,
        enforceSchema=not is_valid_header,
        **CSV_DIALECT,
    )
    # Only the relative order of the ids within a split is used, and that is stable across task retries.
    order_expr = "struct(input_file_name(), input_file_block_start(), monotonically_increasing_id())"
    return with_columns(reader.csv(path, schema), **{FILE_ORDER: order_expr})


def nullify_missing_markers(frame: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Replace missing-value markers with null in all string columns except those in ``keep``."""
    return project(
        frame,
        **{
            name: (
                null_if_missing(quoted(name))
                if data_type == "string" and name not in keep
                else quoted(name)
            )
            for name, data_type in frame.dtypes
        },
    )


def write_csv(frame: DataFrame, path: str) -> None:
    """Overwrite the directory at ``path`` with CSV files, each with a header. File names sort in row order."""
    writer = frame.write.options(
        header=True, timestampNTZFormat=TIMESTAMP_FORMAT, **CSV_DIALECT
    )
    writer.csv(files.require_replaceable(frame.sparkSession, path), mode="overwrite")


def _read_records_with_verdicts(
    spark: SparkSession, path: str, num_fields: int, single_line: bool
) -> DataFrame:
    return with_columns(
        numbered(scan_records(spark, [path], single_line)),
        verdict=malformed_reason("line", num_fields),
    )


def _require_well_formed(records: DataFrame, path: str) -> DataFrame:
    malformed = records.filter("verdict IS NOT NULL")
    if count := malformed.count():
        first = malformed.orderBy("file_name", "line_no").first()
        raise MalformedRecordError(
            f"Malformed records in {path}: {count}. The first is record {first.line_no} of {first.file_name} "
            f"({first.verdict}). Set them aside with a rejects path or with quarantine-upload-records."
        )
    return records


def _drop_header_records(records: DataFrame, header: Sequence[str]) -> DataFrame:
    non_empty = records.filter("line != ''")
    first_lines = aggregate_by(
        non_empty, "file_name", header_line="min(line_no)", line="min_by(line, line_no)"
    )
    matches_header = f"{malformed_reason('line', len(header))} IS NULL AND {fields('line')} = array({literal_list(header)})"
    headers = checkpoint(
        project(first_lines, "file_name", "header_line", fits=matches_header)
    )
    if mismatch := headers.filter("NOT fits").first():
        raise MalformedRecordError(
            f"The header of {mismatch.file_name} is malformed or differs from that of another file"
        )
    return lookup_join(non_empty, headers, ["file_name"], ["line_no"]).filter(
        "line_no > header_line"
    )


def _parse_records(records: DataFrame, schema: StructType) -> DataFrame:
    """Parse raw records into columns, using a sentinel ``lineSep`` so embedded line breaks do not end a record."""
    options = literal_list(
        str(item)
        for option in {**CSV_DIALECT, "lineSep": "\uffff"}.items()
        for item in option
    )
    parse_expr = (
        f"inline(array(from_csv(line, {literal(schema.toDDL())}, map({options}))))"
    )
    return records.selectExpr(parse_expr, f"struct(file_name, line_no) AS {FILE_ORDER}")
