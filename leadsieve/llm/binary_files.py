"""Streaming reads and writes of binary files from Spark tasks, on a file system shared by all executors."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from leadsieve.errors import InputError
from leadsieve.functions.expressions import literal_list, project
from leadsieve.sources import files

# Hadoop URI schemes that Arrow can stream from, mapped to their Arrow equivalents.
STREAMABLE_SCHEMES = {
    "file": "file",
    "hdfs": "hdfs",
    "s3": "s3",
    "s3a": "s3",
    "gs": "gs",
    "abfss": "abfss",
}

SUCCESS_MARKER = "_SUCCESS"


class CorruptFileError(InputError):
    """A file does not conform to its expected format."""


def list_files(spark: SparkSession, path: str, pattern: str) -> DataFrame:
    """Return (path, content) for the matching files. Spark loads content only for files that tasks cannot stream."""
    files_df = spark.read.format("binaryFile").load(
        files.require_exists(spark, path),
        pathGlobFilter=pattern,
        recursiveFileLookup=True,
    )
    if files.qualify_path(spark, path).partition(":")[0] in STREAMABLE_SCHEMES:
        return project(files_df, "path", content="CAST(NULL AS binary)")
    return files_df.select("path", "content")


def open_files(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[dict, pa.NativeFile]]:
    """Yield each row from :func:`list_files` with an input stream that stays open until the next iteration."""
    for batch in batches:
        for row in batch.to_pylist():
            if row["content"] is None:
                filesystem, path = _resolve_filesystem(row["path"])
                stream = filesystem.open_input_file(path)
            else:
                stream = pa.BufferReader(row["content"])
            with stream:
                yield row, stream


@contextmanager
def output_folder(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield the URI of a new or empty folder, and write a ``_SUCCESS`` marker if the block succeeds."""
    if files.qualify_path(spark, path).partition(":")[0] not in STREAMABLE_SCHEMES:
        raise InputError(
            f"Binary files can be written to {literal_list(STREAMABLE_SCHEMES)}, but not to {path}"
        )
    folder = files.make_folder(spark, path)
    yield folder
    files.write_marker(spark, f"{folder}/{SUCCESS_MARKER}", {})


@contextmanager
def partition_file(folder: str, suffix: str) -> Iterator[tuple[str, BinaryIO]]:
    """Yield the file name and output stream for this task's partition.

    Data is written to a hidden temporary file that is renamed on success. Readers skip temporary files left by
    failed attempts, and retries are idempotent because they write the same rows under the same name.
    """
    filesystem, path = _resolve_filesystem(folder)
    file_name = f"part-{TaskContext.get().partitionId():08d}{suffix}"
    temp_path = f"{path}/.draft-{uuid.uuid4().hex}"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield file_name, stream
    filesystem.move(temp_path, f"{path}/{file_name}")


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    scheme, _, rest = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    return fs.FileSystem.from_uri(
        f"{STREAMABLE_SCHEMES[scheme]}:{quote(rest, safe='/:@')}"
    )
