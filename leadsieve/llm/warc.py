"""Read and write web pages as Zstandard WARC archives (``*.warc.zst``), deduplicating repeated payloads."""

import datetime
import io
import re
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from leadsieve.functions.expressions import (
    with_columns,
    project,
    quoted,
    named_struct,
    aggregate_by,
)
from leadsieve.llm import binary_files
from leadsieve.llm.binary_files import CorruptFileError
from leadsieve.llm.rows import unique_column_name
from leadsieve.llm.tasks import Columns, map_partitions, slice_batches
from leadsieve.llm.warc_format import (
    MAX_RECORD_BYTES,
    FrameReader,
    format_record,
    parse_record,
    write_archive,
)
from leadsieve.operators.lookups import lookup_join, filter_by_keys
from leadsieve.operators.ordering import POSITION, rank_rows
from leadsieve.runtime import spill

WARC_SUFFIX = ".warc.zst"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# Records require a target URI, so pages without a URL get this placeholder.
UNKNOWN_TARGET_URI = "about:invalid"
UNSAFE_URI_CHARS = re.compile(r"[\x00-\x20\x7f<>\s]")
PAGE_ID_PATTERN = re.compile(r"-?[0-9]{1,19}")

# A payload below this size takes less space than a reference to it.
MIN_REVISIT_BYTES = 100

RECORD_COLUMNS = {
    "path": "string",
    "offset": "bigint",
    "record_id": "string",
    "record_type": "string",
    "page_id": "bigint",
    "url": "string",
    "date": "string",
    "refers_to_record": "string",
    "payload": "binary",
    "error": "string",
}
BATCH_BYTES = 1024 * 1024


def write_warc(
    pages: DataFrame,
    folder: str,
    captured_at: datetime.datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    max_record_bytes: int = MAX_RECORD_BYTES,
) -> DataFrame:
    """Write one record per row to a new or empty folder, and return (file, records) for each archive.

    Reads ``page_id``, ``url`` and ``html``; a null ``html`` is treated as empty. Among pages with identical payloads of
    at least ``min_revisit_bytes``, rows with the smallest id are written as responses and the rest as revisits. Rows
    with a null id are always responses. Whitespace, control characters and angle brackets in URLs are percent-encoded.
    Every record gets a unique id, even for duplicate rows. Pages are never truncated; a record larger than
    ``max_record_bytes`` is an error. An empty input produces a folder with no records. Duplicate payloads are detected
    by shuffling only their digests.
    """
    date = (
        (captured_at or datetime.datetime.now())
        .astimezone(datetime.UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payloads_df = project(
        pages,
        page_id="bigint(page_id)",
        url="binary(url)",
        payload="binary(coalesce(html, ''))",
    )
    flagged_df = _with_original_ids(
        with_columns(payloads_df, digest="sha2(payload, 256)"), min_revisit_bytes
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        indexed_pages = enumerate(
            page
            for batch in slice_batches(batches, "payload")
            for page in batch.to_pylist()
        )
        with binary_files.partition_file(output_dir, WARC_SUFFIX) as (
            file_name,
            stream,
        ):
            records = (
                _build_page_record(date, f"{output_dir}/{file_name}#{index}", **page)
                for index, page in indexed_pages
            )
            record_count = write_archive(
                stream, (format_record(*parts, max_record_bytes) for parts in records)
            )
        yield {"file": [file_name], "records": [record_count]}

    with binary_files.output_folder(pages.sparkSession, folder) as output_dir:
        return spill(
            map_partitions(flagged_df, write_partition, "file string, records bigint")
        )


def read_warc(
    spark: SparkSession,
    path: str,
    strict: bool = True,
    max_record_bytes: int = MAX_RECORD_BYTES,
) -> DataFrame:
    """Stream the archives at or under ``path`` and return one row of ``RECORD_COLUMNS`` per record.

    An undecodable frame, or a record with an invalid header, length or digest, is an error. If ``strict`` is false,
    each instead produces a row with only ``path``, ``offset`` and ``error``, and reading resumes at the next frame, so
    only the corrupt records are lost. ``max_record_bytes`` bounds task memory. A larger record is not treated as
    corrupt and is never skipped: it is an error in both modes.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for file, stream in binary_files.open_files(batches):
            rows, buffered_bytes = [], 0
            for row in _iter_archive_rows(
                file["path"],
                FrameReader(io.BufferedReader(stream, BATCH_BYTES), max_record_bytes),
            ):
                if strict and "error" in row:
                    raise CorruptFileError(
                        f"{row['path']} at byte {row['offset']}: {row['error']}"
                    )
                rows.append(row)
                buffered_bytes += len(row.get("payload", b"")) + len(row["path"])
                if buffered_bytes >= BATCH_BYTES:
                    yield _columns(rows)
                    rows, buffered_bytes = [], 0
            yield _columns(rows)

    ddl = ", ".join(f"{name} {data_type}" for name, data_type in RECORD_COLUMNS.items())
    return map_partitions(
        binary_files.list_files(spark, path, f"*{WARC_SUFFIX}"), read_partition, ddl
    )


def resolve_revisits(
    records: DataFrame, columns: tuple[str, ...] = ("payload",)
) -> DataFrame:
    """Fill each revisit's ``columns`` from the record it references, and add that record's page id as ``refers_to``.

    These are null if the referenced record is missing. ``records`` is read more than once, so it should be materialized.
    """
    original_col = unique_column_name(records, "_original")
    content_struct = named_struct(
        page="page_id", **{f"value_{i}": quoted(name) for i, name in enumerate(columns)}
    )
    non_revisits_df = project(
        records.filter("record_type != 'revisit'"),
        refers_to_record="record_id",
        **{original_col: content_struct},
    )
    referenced_df = filter_by_keys(
        non_revisits_df,
        records.filter("record_type = 'revisit'").select("refers_to_record"),
    )
    originals_df = spill(
        aggregate_by(
            referenced_df, "refers_to_record", **{original_col: f"min({original_col})"}
        )
    )
    is_revisit = "record_type = 'revisit'"
    return with_columns(
        lookup_join(records, originals_df, ["refers_to_record"], ["record_id"]),
        **{
            name: f"IF({is_revisit}, {original_col}.value_{i}, {quoted(name)})"
            for i, name in enumerate(columns)
        },
        refers_to=f"IF({is_revisit}, {original_col}.page, NULL)",
    ).drop(original_col)


def _with_original_ids(df: DataFrame, min_bytes: int) -> DataFrame:
    """Add the smallest page id of each duplicated payload as ``original``, and flag the one row revisits refer to."""
    counts_df = aggregate_by(
        df.filter(f"length(payload) >= {min_bytes}"),
        "digest",
        "page_id",
        rows="count(*)",
    )
    duplicates_df = aggregate_by(
        counts_df,
        "digest",
        original="min(page_id)",
        rivals="min_by(rows, page_id)",
        ids="count(page_id)",
    )
    duplicates_df = spill(duplicates_df.filter("ids > 1").drop("ids"))
    flagged_df = with_columns(
        lookup_join(df, duplicates_df, ["digest"], ["page_id", "url"]),
        is_referred_to="(page_id = original) IS TRUE",
    )
    if not duplicates_df.filter("rivals > 1").isEmpty():
        is_tied = "is_referred_to AND rivals > 1"
        tied_df = rank_rows(
            flagged_df.filter(is_tied),
            "monotonically_increasing_id()",
            within=["digest"],
        )
        resolved_df = with_columns(tied_df, is_referred_to=f"{POSITION} = 1").select(
            *flagged_df.columns
        )
        flagged_df = flagged_df.filter(f"NOT ({is_tied})").union(spill(resolved_df))
    return flagged_df.drop("rivals")


def _build_page_record(
    date: str,
    location: str,
    page_id: int | None,
    url: bytes | None,
    payload: bytes,
    digest: str,
    original: int | None,
    is_referred_to: bool,
) -> tuple[dict[str, str], bytes]:
    """Return the WARC header fields and content block for a page.

    An original's record id is derived from its page id and digest, so a revisit can reference it without a lookup.
    """
    is_revisit = None not in (original, page_id) and original != page_id
    target_uri = UNSAFE_URI_CHARS.sub(
        lambda match: quote(match[0]), (url or b"").decode(errors="replace")
    )
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _make_record_id(
            f"{original}:{digest}" if is_referred_to else location
        ),
        "WARC-Date": date,
        "WARC-Target-URI": target_uri or UNKNOWN_TARGET_URI,
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http;msgtype=response",
    }
    if page_id is not None:
        fields["Page-ID"] = str(page_id)
    if is_revisit:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _make_record_id(f"{original}:{digest}"),
        }
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    return fields, http_header.encode() + (b"" if is_revisit else payload)


def _make_record_id(name: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, name).urn}>"


def _iter_archive_rows(path: str, reader: FrameReader) -> Iterator[dict]:
    while True:
        try:
            for frame in reader:
                yield {
                    "path": path,
                    "offset": reader.offset,
                    **_parse_record_row(frame),
                }
            return
        except CorruptFileError as error:
            yield {"path": path, "offset": reader.offset, "error": str(error)}
            reader.skip_damage()


def _parse_record_row(frame: bytes) -> dict:
    try:
        record = parse_record(frame)
    except CorruptFileError as error:
        return {"error": str(error)}
    fields = record.fields
    page_id = fields.get("page-id", "")
    target_uri = fields.get("warc-target-uri", UNKNOWN_TARGET_URI).strip("<>")
    return {
        "record_id": fields["warc-record-id"],
        "record_type": fields["warc-type"],
        "page_id": (
            int(page_id)
            if PAGE_ID_PATTERN.fullmatch(page_id) and -(2**63) <= int(page_id) < 2**63
            else None
        ),
        "url": None if target_uri == UNKNOWN_TARGET_URI else target_uri,
        "date": fields["warc-date"],
        "refers_to_record": fields.get("warc-refers-to"),
        "payload": record.payload,
    }


def _columns(rows: list[dict]) -> Columns:
    return {name: [row.get(name) for row in rows] for name in RECORD_COLUMNS}
