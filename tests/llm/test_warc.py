import base64
import hashlib
import io
import random
import struct

import pyarrow.parquet as pq
import pytest
import zstandard
from pyspark.errors import PySparkException

from leadsieve.llm import jobs, statements
from leadsieve.llm.binary_files import CorruptFileError
from leadsieve.llm.warc import read_warc, resolve_revisits, write_warc
from leadsieve.llm.warc_format import (
    READ_CHUNK_BYTES,
    FrameReader,
    parse_record,
    write_archive,
)
from leadsieve.sources.tables import create_local_table
from tests.llm.corpora import random_words, with_conflicting_columns
from tests.support import assert_matches_sql, collect_sorted_rows, run_sql

# All records, pages and corrupt inputs in this file are synthetic.
PAGES_SCHEMA = "page_id bigint, url string, html string"


def foreign_record(body=b"hello"):
    """Build a record as third-party tools write it: WARC 1.0, a folded header line and a Base32 SHA-1 digest."""
    header = b"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID:\r\n <urn:x:1>\r\nwarc-date: 2024-01-01T00:00:00Z\r\n"
    digest = b"WARC-Block-Digest: sha1:%s\r\n" % base64.b32encode(
        hashlib.sha1(body).digest()
    )
    return header + digest + b"Content-Length: %d\r\n\r\n%s\r\n\r\n" % (len(body), body)


def test_job_round_trips_all_pages_including_duplicates(spark, medium_dir, tmp_path):
    duplicates_sql = "SELECT -page_id - 1, url, html FROM pages WHERE page_id % 3 = 0"
    pq.write_table(
        run_sql(f"FROM pages UNION ALL {duplicates_sql}", medium_dir),
        tmp_path / "pages.parquet",
    )
    assert_matches_sql(
        jobs.archived_pages(spark, str(tmp_path)),
        statements.ARCHIVED_PAGES_SQL,
        str(tmp_path),
    )


def test_payloads_are_deduplicated_and_edge_case_pages_round_trip(
    spark, tmp_path, either_size
):
    large = "é" * 50
    small = "x" * 99
    warc_like = "\r\n\r\nWARC/1.1\r\n\r\n" * 100_000
    rows = [
        (5, "http://a/ b\r\nX: y", large),
        (3, None, large),
        (3, None, large),
        (9, "", large),
        (None, "u", large),
    ]
    rows += [
        (1, "u", small),
        (2, "u", small),
        (6, "u", None),
        (7, "u", ""),
        (8, "u", warc_like),
    ]
    write_warc(
        with_conflicting_columns(
            create_local_table(spark, rows, PAGES_SCHEMA),
            "digest",
            "payload",
            "original",
        ),
        str(tmp_path),
    )
    records_df = read_warc(spark, str(tmp_path)).cache()
    assert collect_sorted_rows(
        records_df.filter("record_type = 'revisit'"),
        "page_id",
        "url",
        "length(payload)",
    ) == [
        (5, "http://a/%20b%0D%0AX:%20y", 0),
        (9, None, 0),
    ]
    assert records_df.select("record_id").distinct().count() == len(rows)
    actual = collect_sorted_rows(
        resolve_revisits(records_df),
        "coalesce(page_id, 0)",
        "string(payload)",
        "refers_to",
    )
    assert actual == sorted(
        (page_id or 0, html or "", 3 if page_id in (5, 9) else None)
        for page_id, _, html in rows
    )


def test_independently_parsed_archive_matches_reference_records(spark, tmp_path):
    rng, records = random.Random(3), {}
    bodies = [" ".join(random_words(rng, count)) for count in (2, 30, 30, 30, 300)]
    pages = dict(enumerate(rng.choices(bodies, k=150)))
    write_warc(
        create_local_table(
            spark,
            [(page_id, "u", html) for page_id, html in pages.items()],
            PAGES_SCHEMA,
        ).coalesce(1),
        str(tmp_path),
    )
    data = (tmp_path / "part-00000000.warc.zst").read_bytes()
    dict_size = int.from_bytes(data[4:8], "little")
    decompressor = zstandard.ZstdDecompressor(
        zstandard.ZstdCompressionDict(zstandard.decompress(data[8 : 8 + dict_size]))
    )
    for text in (
        decompressor.stream_reader(data[8 + dict_size :], read_across_frames=True)
        .read()
        .decode()
        .split("WARC/1.1")[1:]
    ):
        header, _, payload, _ = text.split("\r\n\r\n")
        fields = dict(line.split(": ", 1) for line in header.strip().splitlines())
        records[int(fields["Page-ID"])] = (
            fields["WARC-Record-ID"],
            fields.get("WARC-Refers-To"),
            payload,
        )
    for page_id, html in pages.items():
        first_id = min(other_id for other_id in pages if pages[other_id] == html)
        assert records[page_id][1:] == (
            (records[first_id][0], "")
            if first_id < page_id and len(html) >= 100
            else (None, html)
        )


def test_oversized_record_raises_and_is_not_treated_as_corrupt(spark, tmp_path):
    pages_df = create_local_table(spark, [(1, "u", "x" * 5000)], PAGES_SCHEMA)
    with pytest.raises(Exception, match="more than max_record_bytes"):
        write_warc(pages_df, str(tmp_path / "refused"), max_record_bytes=5000)
    write_warc(pages_df, str(tmp_path / "written"), max_record_bytes=6000)
    assert (
        read_warc(spark, str(tmp_path / "written"), max_record_bytes=6000)
        .first()
        .payload
        == b"x" * 5000
    )
    with pytest.raises(PySparkException, match="more than max_record_bytes"):
        read_warc(
            spark, str(tmp_path / "written"), strict=False, max_record_bytes=5000
        ).collect()


def test_empty_table(spark, tmp_path):
    write_warc(create_local_table(spark, [], PAGES_SCHEMA), str(tmp_path))
    assert read_warc(spark, str(tmp_path)).collect() == []


def test_archive_starts_with_dictionary_required_by_every_frame():
    rng, stream = random.Random(1), io.BytesIO()
    records = [
        foreign_record(" ".join(random_words(rng, 50)).encode()) for _ in range(200)
    ]
    write_archive(stream, records)
    data = stream.getvalue()
    magic, dict_size = struct.unpack_from("<II", data)
    assert magic == 0x184D2A5D
    with pytest.raises(zstandard.ZstdError):
        zstandard.decompress(data[8 + dict_size :])
    decompressor = zstandard.ZstdDecompressor(
        zstandard.ZstdCompressionDict(zstandard.decompress(data[8 : 8 + dict_size]))
    )
    reader = FrameReader(io.BytesIO(data))
    assert [
        (frame, decompressor.decompress(data[reader.offset :])) for frame in reader
    ] == list(zip(records, records))


def test_reader_handles_uncompressed_dictionary_and_other_skippable_frames():
    records = [foreign_record(b"record %d" % i) for i in range(100)]
    dictionary = zstandard.train_dictionary(1024, records)
    frames = map(
        zstandard.ZstdCompressor(
            dict_data=dictionary, write_content_size=False
        ).compress,
        records,
    )
    data = struct.pack("<II", 0x184D2A5D, len(dictionary)) + dictionary.as_bytes()
    data += (struct.pack("<II", 0x184D2A50, 3) + b"abc").join(frames)
    assert [parse_record(frame).payload for frame in FrameReader(io.BytesIO(data))] == [
        b"record %d" % i for i in range(100)
    ]


@pytest.mark.parametrize(
    ("old", "new", "complaint"),
    [
        (b"WARC/1.0", b"WARC/9", "no WARC header"),
        (b"WARC-Type: ", b"WARC Type ", "malformed header line"),
        (b"warc-date", b"other", "missing field warc-date"),
        (b"Length: 5", b"Length: 4", "Content-Length"),
        (b"Length: 5", b"Length: five", "Content-Length"),
        (b"hello\r\n\r\n", b"hello", "Content-Length"),
        (b"hello", b"jello", "digest does not match"),
    ],
)
def test_headers_lengths_and_digests_are_validated(old, new, complaint):
    with pytest.raises(CorruptFileError, match=complaint):
        parse_record(foreign_record().replace(old, new))


def test_corrupt_frames_raise_in_strict_mode_and_yield_error_rows_otherwise(
    spark, tmp_path
):
    valid = zstandard.compress(foreign_record())
    invalid = zstandard.compress(b"junk")
    (tmp_path / "a file.warc.zst").write_bytes(valid + invalid + valid + valid[:-3])
    assert collect_sorted_rows(
        read_warc(spark, str(tmp_path), strict=False),
        "offset",
        "string(payload)",
        "error",
    ) == [
        (0, "hello", None),
        (len(valid), None, "no WARC header"),
        (len(valid + invalid), "hello", None),
        (len(valid + invalid + valid), None, "the file ends inside a frame"),
    ]
    with pytest.raises(PySparkException, match=f"at byte {len(valid)}"):
        read_warc(spark, str(tmp_path)).collect()


def test_reader_recovers_after_undecodable_frame(spark, tmp_path):
    rng, stream = random.Random(2), io.BytesIO()
    bodies = [
        " ".join(random_words(rng, rng.choice([30, 3000]))).encode() for _ in range(120)
    ]
    write_archive(stream, map(foreign_record, bodies))
    data = bytearray(stream.getvalue())
    reader = FrameReader(io.BytesIO(stream.getvalue()))
    offsets = [reader.offset for _ in reader]
    del data[offsets[90] + 20 : offsets[91]]
    data[(offsets[40] + offsets[41]) // 2] ^= 0xFF
    data[offsets[3]] ^= 0xFF
    (tmp_path / "damaged.warc.zst").write_bytes(data)
    actual = collect_sorted_rows(
        read_warc(spark, str(tmp_path), strict=False), "offset", "payload", "error"
    )
    assert [offset for offset, _, error in actual if error] == [
        offsets[3],
        offsets[40],
        offsets[90],
    ]
    assert [payload for _, payload, _ in actual] == [
        None if i in (3, 40, 90) else body for i, body in enumerate(bodies)
    ]


@pytest.mark.parametrize("junk", range(READ_CHUNK_BYTES - 3, READ_CHUNK_BYTES + 2))
def test_reader_finds_next_frame_across_chunk_boundary(junk):
    reader = FrameReader(io.BytesIO(b"x" * junk + zstandard.compress(b"whole")))
    with pytest.raises(CorruptFileError):
        list(reader)
    reader.skip_damage()
    assert [(reader.offset, frame) for frame in reader] == [(junk, b"whole")]
