"""File listing, path and marker file utilities for any Hadoop-compatible file system."""

import json
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from leadsieve.errors import InputError, MissingInputError
from leadsieve.runtime import resolve_hadoop_path, new_scratch_dir

# Manifest of the custom-named files in an output directory.
NAMED_FILES_MARKER = "_files.json"


def _list_matching_files(spark: SparkSession, path: str, pattern: str) -> Any:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.listStatus(
        hadoop_path, getattr(spark._jvm, "org.apache.hadoop.fs.GlobFilter")(pattern)
    )


def _count_matching_files(spark: SparkSession, path: str, pattern: str) -> int:
    return len(_list_matching_files(spark, path, pattern))


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.isDirectory(hadoop_path)


def require_exists(spark: SparkSession, path: str) -> str:
    """Return ``path``, or raise ``MissingInputError`` if it does not exist."""
    if not exists(spark, path):
        raise MissingInputError(f"Missing input: {path}")
    return path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of ``path``, including the file system scheme."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def make_folder(spark: SparkSession, path: str) -> str:
    """Create a directory, or reuse an empty one, and return its fully qualified URI."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if fs.exists(hadoop_path) and _count_matching_files(spark, path, "*"):
        raise InputError(f"{path} is not empty")
    fs.mkdirs(hadoop_path)
    return qualify_path(spark, path)


@contextmanager
def temporary_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a temporary directory shared by all executors, and delete it on exit."""
    folder = make_folder(spark, new_scratch_dir(spark, purpose))
    try:
        yield folder
    finally:
        fs, hadoop_path = resolve_hadoop_path(spark, folder)
        fs.delete(hadoop_path, True)


def count_part_files(spark: SparkSession, folder: str) -> int:
    """Count the part files that Spark has written to ``folder``."""
    return _count_matching_files(spark, folder, "part-*")


def contains_parquet(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a ``.parquet`` file or a directory containing one."""
    return _count_matching_files(spark, path, "*.parquet") > 0


def require_replaceable(spark: SparkSession, path: str) -> str:
    """Return ``path`` if it is unused or holds only previous output, so a mistyped path cannot cause data loss."""
    output_glob = "{part-*,_*,.*.crc,.draft-*,.spark-staging-*}"
    if exists(spark, path) and _count_matching_files(
        spark, path, "*"
    ) > _count_matching_files(spark, path, output_glob):
        all_names, output_names = (
            {
                status.getPath().getName()
                for status in _list_matching_files(spark, path, pattern)
            }
            for pattern in ("*", output_glob)
        )
        if all_names.difference(
            output_names, read_marker(spark, f"{path}/{NAMED_FILES_MARKER}") or ()
        ):
            raise InputError(
                f"{path} holds files that are no earlier output, and is not replaced"
            )
    return path


def require_no_overlap(spark: SparkSession, output_path: str, input_path: str) -> str:
    """Return ``output_path``, or raise ``InputError`` if it equals or contains ``input_path``."""
    if f"{qualify_path(spark, input_path)}/".startswith(
        f"{qualify_path(spark, output_path)}/"
    ):
        raise InputError(
            f"Writing to {output_path} would replace the input {input_path}"
        )
    return output_path


def rename_partitions_to_files(
    spark: SparkSession, folder: str, file_names: Mapping[str, str]
) -> None:
    """Replace each partition directory with its single part file, renamed according to ``file_names``."""
    write_marker(
        spark, f"{folder}/{NAMED_FILES_MARKER}", [*file_names, *file_names.values()]
    )
    for partition, name in file_names.items():
        fs, partition_path = resolve_hadoop_path(spark, f"{folder}/{partition}")
        (part_file,) = _list_matching_files(spark, f"{folder}/{partition}", "part-*")
        if not fs.rename(
            part_file.getPath(), resolve_hadoop_path(spark, f"{folder}/{name}")[1]
        ):
            raise OSError(f"{folder}/{name} cannot be created")
        fs.delete(partition_path, True)


def size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files at or under ``path``."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def read_first_bytes(spark: SparkSession, path: str, length: int) -> bytes:
    """Read the first ``length`` bytes of a file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readNBytes(length))
    finally:
        stream.close()


def list_data_files(spark: SparkSession, *paths: str) -> DataFrame:
    """Recursively list (path, modificationTime, length) of non-empty data files in ``paths`` without opening them."""
    return (
        spark.read.format("binaryFile")
        .load(list(paths), recursiveFileLookup=True)
        .drop("content")
    )


def copy_hidden_files(
    spark: SparkSession, folder: str, pattern: str, prefix: str
) -> str | None:
    """Copy matching files whose names start with ``_`` to a new shared directory, prepending ``prefix`` to each name.

    Spark's readers skip such files even when they are passed explicitly. Returns the new directory, or None if no
    files match.
    """
    fs = resolve_hadoop_path(spark, folder)[0]
    statuses = _list_matching_files(spark, folder, f"_{pattern}")
    hidden_files = [status.getPath() for status in statuses if status.isFile()]
    target_dir = new_scratch_dir(spark, "visible")
    for source in hidden_files:
        target = resolve_hadoop_path(spark, f"{target_dir}/{prefix}{source.getName()}")
        getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").copy(
            fs, source, *target, False, fs.getConf()
        )
    return target_dir if hidden_files else None


def read_marker(spark: SparkSession, path: str) -> Any:
    """Return the parsed content of a JSON marker file, or None if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def write_marker(spark: SparkSession, path: str, content: Any) -> None:
    """Atomically create a JSON marker file. An existing marker is never overwritten."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    _, temp_path = resolve_hadoop_path(
        spark, f"{path.rpartition('/')[0]}/.draft-{uuid.uuid4().hex}"
    )
    stream = fs.create(temp_path)
    try:
        stream.write(json.dumps(content).encode())
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(f"Another run has already written {path}")
