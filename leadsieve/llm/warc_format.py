"""WARC 1.1 records and their Zstandard container, as specified by the IIPC.

An archive may begin with a skippable frame that holds a compression dictionary, which may itself be compressed.
Each record is then stored in its own frame, so it can be decoded given only its offset and the dictionary.
"""

import base64
import hashlib
import re
import struct
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from itertools import chain
from typing import BinaryIO

import zstandard

from leadsieve.errors import InputError
from leadsieve.llm.binary_files import CorruptFileError

# Magic numbers of Zstandard skippable frames, including the one that marks a WARC dictionary.
SKIPPABLE_MAGICS = range(0x184D2A50, 0x184D2A60)
DICTIONARY_MAGIC = 0x184D2A5D
SKIPPABLE_HEADER = struct.Struct("<II")

WARC_VERSIONS = ("WARC/1.0", "WARC/1.1")
MANDATORY_FIELDS = ("warc-record-id", "content-length", "warc-date", "warc-type")
DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")
FIELD_PATTERN = re.compile(r"([!#-'*+\-.0-9A-Z^-z|~]+):(.*)")
FOLDED_LINE_PATTERN = re.compile(r"\r\n[ \t]+")
BLANK_LINE = b"\r\n\r\n"

# A file's dictionary is trained on its first records.
DICTIONARY_BYTES = 32 * 1024
TRAINING_BYTES = 1024 * 1024

# The maximum size of a value in a Spark row, and therefore the default record size limit.
MAX_RECORD_BYTES = 2**31 - 1024
READ_CHUNK_BYTES = 4096


class RecordTooLargeError(InputError):
    """Raised when a record, corrupt or not, exceeds the caller's size limit."""

    def __init__(self, limit: int):
        super().__init__(f"A record has more than max_record_bytes, which is {limit}")


@dataclass(frozen=True)
class WarcRecord:
    """A parsed record. ``fields`` has lowercase keys, and ``payload`` is the content block without any HTTP header."""

    fields: dict[str, str]
    payload: bytes


def format_record(
    fields: Mapping[str, str], block: bytes, max_bytes: int = MAX_RECORD_BYTES
) -> bytes:
    """Serialize a record with the given header fields, adding the block digest and content length."""
    computed_fields = {
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Length": len(block),
    }
    lines = [
        WARC_VERSIONS[-1],
        *(f"{name}: {value}" for name, value in {**fields, **computed_fields}.items()),
    ]
    record = b"".join(["\r\n".join(lines).encode(), BLANK_LINE, block, BLANK_LINE])
    if len(record) > max_bytes:
        raise RecordTooLargeError(max_bytes)
    return record


def parse_record(data: bytes) -> WarcRecord:
    """Parse a single record, validating its version, fields, length, terminator and digests."""
    header, separator, body = data.partition(BLANK_LINE)
    version, *lines = FOLDED_LINE_PATTERN.sub(
        " ", header.decode(errors="replace")
    ).split("\r\n")
    if version not in WARC_VERSIONS or not separator:
        raise CorruptFileError("no WARC header")
    if not all(matches := [FIELD_PATTERN.fullmatch(line) for line in lines]):
        raise CorruptFileError("malformed header line")
    fields = {match[1].lower(): match[2].strip() for match in matches}
    if missing := [name for name in MANDATORY_FIELDS if name not in fields]:
        raise CorruptFileError(f"missing field {missing[0]}")
    block = body.removesuffix(BLANK_LINE)
    if len(block) == len(body) or (fields["content-length"].lstrip("0") or "0") != str(
        len(block)
    ):
        raise CorruptFileError("the record does not end where Content-Length says")
    is_http = fields.get("content-type", "").startswith("application/http")
    payload = block.partition(BLANK_LINE)[2] if is_http else block
    _check_digest(fields, "warc-block-digest", block)
    if fields["warc-type"] != "revisit" and not fields.keys() & {
        "warc-truncated",
        "warc-segment-number",
    }:
        _check_digest(fields, "warc-payload-digest", payload)
    return WarcRecord(fields, payload)


def write_archive(stream: BinaryIO, records: Iterable[bytes], level: int = 3) -> int:
    """Write the dictionary and one frame per record, and return the number of records."""
    records = iter(records)
    samples = []
    sample_bytes = 0
    while sample_bytes < TRAINING_BYTES and (record := next(records, None)):
        samples.append(record)
        sample_bytes += len(record)
    dictionary = _train_dictionary(
        [record[:TRAINING_BYTES] for record in samples], level
    )
    if dictionary is not None:
        compressed_dict = zstandard.compress(dictionary.as_bytes())
        stream.write(
            SKIPPABLE_HEADER.pack(DICTIONARY_MAGIC, len(compressed_dict))
            + compressed_dict
        )
    compressor = zstandard.ZstdCompressor(level, dictionary, write_checksum=True)
    count = 0
    for count, record in enumerate(chain(samples, records), 1):
        stream.write(compressor.compress(record))
    return count


class FrameReader:
    """Iterates over the decompressed frames of an archive. ``offset`` is the file position of the current frame."""

    def __init__(self, stream: BinaryIO, max_bytes: int = MAX_RECORD_BYTES):
        self._stream, self._max_bytes = stream, max_bytes
        self._decompressor = zstandard.ZstdDecompressor()
        self.offset = 0

    def __iter__(self) -> Iterator[bytes]:
        try:
            while header := self._stream.read(SKIPPABLE_HEADER.size):
                self.offset = self._stream.tell() - len(header)
                magic, size = SKIPPABLE_HEADER.unpack(
                    header.ljust(SKIPPABLE_HEADER.size, b"\xff")
                )
                if magic not in SKIPPABLE_MAGICS:
                    yield self._decode(header)
                elif (
                    size > MAX_RECORD_BYTES
                    or len(content := self._stream.read(size)) < size
                ):
                    raise CorruptFileError("the file ends inside a skippable frame")
                elif magic == DICTIONARY_MAGIC:
                    self._load_dictionary(content)
        except zstandard.ZstdError as error:
            raise CorruptFileError(str(error)) from error

    def skip_damage(self) -> None:
        """Seek from the current frame to the next frame magic number, if any, so that iteration resumes there."""
        self._stream.seek(self.offset + 1)
        tail = b""
        while chunk := self._stream.read(READ_CHUNK_BYTES):
            window = tail + chunk
            if (start := window.find(zstandard.FRAME_HEADER)) >= 0:
                self._stream.seek(start - len(window), 1)
                return
            tail = window[1 - len(zstandard.FRAME_HEADER) :]

    def _load_dictionary(self, content: bytes) -> None:
        if content.startswith(zstandard.FRAME_HEADER):
            content = zstandard.decompress(content, max_output_size=MAX_RECORD_BYTES)
        self._decompressor = zstandard.ZstdDecompressor(
            zstandard.ZstdCompressionDict(content)
        )

    def _decode(self, header: bytes) -> bytes:
        decoder = self._decompressor.decompressobj(write_size=4 * READ_CHUNK_BYTES)
        content = bytearray(decoder.decompress(header))
        while not decoder.eof:
            if not (compressed := self._stream.read(READ_CHUNK_BYTES)):
                raise CorruptFileError("the file ends inside a frame")
            content += decoder.decompress(compressed)
            if len(content) > self._max_bytes:
                raise RecordTooLargeError(self._max_bytes)
        self._stream.seek(-len(decoder.unused_data), 1)
        return bytes(content)


def _train_dictionary(
    samples: list[bytes], level: int
) -> zstandard.ZstdCompressionDict | None:
    """Train the optional compression dictionary, or return None if there are too few samples."""
    try:
        return zstandard.train_dictionary(
            DICTIONARY_BYTES, samples, k=512, d=8, f=18, level=level
        )
    except zstandard.ZstdError:
        return None


def _check_digest(fields: Mapping[str, str], field_name: str, content: bytes) -> None:
    """Verify a base16 or base32 digest field against ``content``. Digests with an unknown algorithm are skipped."""
    algorithm, _, expected = (
        fields.get(field_name, "").lower().rstrip("=").partition(":")
    )
    if algorithm in DIGEST_ALGORITHMS:
        digest = hashlib.new(algorithm, content).digest()
        if expected != digest.hex() and expected != base64.b32encode(
            digest
        ).decode().lower().rstrip("="):
            raise CorruptFileError(f"{field_name} does not match")
