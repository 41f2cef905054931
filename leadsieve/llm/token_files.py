"""Read and write a corpus as binary files of Simple-8b-packed token ids, sorted by ``doc_id``.

A folder contains ``part-NNNNNNNN.s8b`` files whose names sort in ``doc_id`` order. All numbers are little-endian::

    file     MAGIC, segments, footer
    footer   document count u64, token count u64, MAGIC
    segment  body size in bytes u64, body CRC-32 u32, then the body, with arrays for a few megabytes of text:
             doc_id, its null mask, tokens per document, and the four arrays of a simple8b.PackedArray
    array    three-byte NumPy dtype string (such as "<u8"), element count u64, elements
"""

import struct
import zlib
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from leadsieve.errors import InputError, MissingInputError
from leadsieve.functions.expressions import aliased_columns, project
from leadsieve.llm import binary_files, simple8b
from leadsieve.llm.binary_files import CorruptFileError
from leadsieve.llm.ragged import RaggedArray
from leadsieve.llm.tasks import (
    Columns,
    cached_for_stage,
    map_partitions,
    shard_count,
    slice_batches,
)
from leadsieve.llm.tokenizing import worker_encoder
from leadsieve.operators.lookups import lookup_join
from leadsieve.operators.ordering import rank_rows
from leadsieve.runtime import spill
from leadsieve.sources import files

MAGIC, SUFFIX = b"S8BIDS01", ".s8b"
FOOTER = struct.Struct("<QQ8s")
SEGMENT_HEAD = struct.Struct("<QI")
ARRAY_HEAD = struct.Struct("<3sQ")

SEGMENT_TEXT_BYTES = 2 * 1024 * 1024
FILE_TEXT_BYTES = 32 * 1024 * 1024


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    special_strings_are_text: bool = False,
    file_text_bytes: int = FILE_TEXT_BYTES,
) -> DataFrame:
    """Write each document's token ids followed by ``end_id``, and return one (file, documents, ids) row per file.

    Reads ``doc_id`` and the full, untruncated ``text``; a document never spans two files. Null text is treated as
    empty. Every row is written: duplicate ids are ordered by a hash of their text, and null ids sort first.
    Empty input produces a folder with no documents.
    ``folder`` must be new or empty. ``tokenizer_file`` is read on the driver.
    """
    spark = docs.sparkSession
    if not 0 <= end_id < 2**32:
        raise InputError("The end id must be an unsigned 32-bit integer")
    if not Path(tokenizer_file).is_file():
        raise MissingInputError(f"Missing tokenizer: {tokenizer_file}")
    definition = spark.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )
    df = project(docs, doc_id="bigint(doc_id)", text="text")
    sort_keys = ["doc_id", *aliased_columns({"tie": "xxhash64(text)"})]
    sorted_df = df.repartitionByRange(
        shard_count(df, file_text_bytes), *sort_keys
    ).sortWithinPartitions(*sort_keys)
    with binary_files.output_folder(spark, folder) as output_dir:
        write_partition = partial(
            _write_token_file, output_dir, definition, special_strings_are_text, end_id
        )
        return spill(
            map_partitions(
                sorted_df, write_partition, "file string, documents bigint, ids bigint"
            )
        )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return (doc_id, start, n_tokens, ids) per document, with ``ids`` as little-endian unsigned 32-bit integers.

    ``start`` is the total token count of all preceding documents; computing it shuffles only the file footers.
    Raises an error if the folder was only partially written or a file is corrupt.
    """
    files.require_exists(spark, f"{folder}/{binary_files.SUCCESS_MARKER}")
    files_df = binary_files.list_files(spark, folder, f"*{SUFFIX}")
    totals_df = rank_rows(
        map_partitions(files_df, _read_file_totals, "path string, ids bigint"),
        "path",
        weights={"ids": "ids"},
    )
    offsets_df = lookup_join(
        files_df,
        project(totals_df, "path", start="ids_through - ids"),
        ["path"],
        ["path"],
    )
    return map_partitions(
        offsets_df,
        _read_documents,
        "doc_id bigint, start bigint, n_tokens bigint, ids binary",
    )


def _write_token_file(
    folder: str,
    definition: Broadcast,
    special_strings_are_text: bool,
    end_id: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    encoder = cached_for_stage(
        worker_encoder, definition.value, special_strings_are_text
    )
    num_docs = 0
    num_tokens = 0
    with binary_files.partition_file(folder, SUFFIX) as (file_name, stream):
        stream.write(MAGIC)
        for batch in slice_batches(batches, "text", SEGMENT_TEXT_BYTES):
            ids = encoder.encode(batch["text"])
            terminated_ids = RaggedArray.of_lengths(
                np.insert(ids.values, ids.offsets[1:], end_id), ids.lengths + 1
            )
            stream.write(_encode_segment(batch["doc_id"], terminated_ids))
            num_docs, num_tokens = num_docs + len(terminated_ids), num_tokens + len(
                terminated_ids.values
            )
        stream.write(FOOTER.pack(num_docs, num_tokens, MAGIC))
    yield {"file": [file_name], "documents": [num_docs], "ids": [num_tokens]}


def _encode_segment(doc_ids: pa.Array, ids: RaggedArray) -> bytes:
    packed = simple8b.pack(ids.values)
    doc_arrays = (
        doc_ids.fill_null(0).to_numpy(),
        doc_ids.is_null().to_numpy(zero_copy_only=False),
        ids.lengths,
    )
    arrays = (
        *doc_arrays,
        packed.word_offsets,
        packed.escape_offsets,
        packed.words,
        packed.escapes,
    )
    body = b"".join(
        ARRAY_HEAD.pack(array.dtype.str.encode(), len(array)) + array.tobytes()
        for array in arrays
    )
    return SEGMENT_HEAD.pack(len(body), zlib.crc32(body)) + body


def _read_file_totals(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for row, stream in binary_files.open_files(batches):
        footer = stream.read_at(FOOTER.size, max(stream.size() - FOOTER.size, 0))
        if (
            stream.read_at(len(MAGIC), 0) != MAGIC
            or len(footer) < FOOTER.size
            or not footer.endswith(MAGIC)
        ):
            raise CorruptFileError(f"{row['path']} is no complete token file")
        yield {"path": [row["path"]], "ids": [FOOTER.unpack(footer)[1]]}


def _read_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for row, stream in binary_files.open_files(batches):
        token_offset = row["start"]
        footer_offset = stream.size() - FOOTER.size
        stream.seek(len(MAGIC))
        while stream.tell() < footer_offset:
            size, checksum = SEGMENT_HEAD.unpack(stream.read(SEGMENT_HEAD.size))
            if (
                stream.tell() + size > footer_offset
                or zlib.crc32(body := stream.read(size)) != checksum
            ):
                raise CorruptFileError(f"{row['path']} has a damaged segment")
            doc_ids, null_mask, lengths, *packed = _decode_arrays(body)
            ids = RaggedArray.of_lengths(
                simple8b.PackedArray(int(lengths.sum()), *packed).unpack(), lengths
            )
            starts = token_offset + ids.offsets[:-1]
            token_offset = token_offset + len(ids.values)
            doc_ids = pa.array(doc_ids, mask=null_mask)
            yield {
                "doc_id": doc_ids,
                "start": starts,
                "n_tokens": lengths,
                "ids": ids.to_binary(),
            }


def _decode_arrays(body: bytes) -> Iterator[np.ndarray]:
    offset = 0
    while offset < len(body):
        dtype, count = ARRAY_HEAD.unpack_from(body, offset)
        array = np.frombuffer(
            body, dtype.decode(), count, offset + ARRAY_HEAD.size
        ).copy()
        offset += ARRAY_HEAD.size + array.nbytes
        yield array
