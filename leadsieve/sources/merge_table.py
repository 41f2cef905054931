"""A Parquet table with one current row per key that merges each batch of changes exactly once."""

import uuid
from bisect import bisect_left
from collections.abc import Callable
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession

from leadsieve.errors import MissingInputError
from leadsieve.sources import files

# Maximum number of parts combined on read. Exceeding it compacts the newer parts into one.
MAX_PARTS = 8


@dataclass(frozen=True)
class _Commit:
    number: int = 0
    parts: list[str] = field(default_factory=list)
    batch: str | None = None


class MergeTable:
    """A merge-on-read table backed by Parquet files and a commit log.

    Plain Parquet cannot be updated in place, and rewriting a large table for every batch is too expensive. Each batch
    is therefore written as a separate part, and ``combine`` reduces the rows of all parts to one per key.

    A part becomes visible only once a commit marker references it, so an interrupted merge leaves the table unchanged
    and can be retried. Concurrent writers are not supported. Parts replaced by compaction are retained for active
    readers; :meth:`live_parts` tells a retention job what to keep.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        combine: Callable[[DataFrame], DataFrame],
    ):
        self._spark = spark
        self._folder = folder
        self._combine = combine

    def merge(self, batch_id: str, changes_df: DataFrame) -> bool:
        """Merge ``changes_df`` (one row per key). Skip the batch and return False if it was already merged."""
        last = self._last_commit()
        if batch_id == last.batch or files.exists(
            self._spark, self._receipt_path(batch_id)
        ):
            return False
        # A commit records only the latest batch ID, so write a marker for the previous batch before superseding it.
        if last.batch is not None and not files.exists(
            self._spark, self._receipt_path(last.batch)
        ):
            files.write_marker(self._spark, self._receipt_path(last.batch), last.batch)
        last = self._commit(
            last, parts=[*last.parts, self._write_part(changes_df)], batch=batch_id
        )
        if len(last.parts) > MAX_PARTS:
            self._rewrite_from(last, self._first_small_part(last))
        return True

    def read(
        self, key_filter: Callable[[DataFrame], DataFrame] | None = None
    ) -> DataFrame:
        """Return the current rows. ``key_filter`` selects a subset of keys before the parts are combined."""
        return self._rows(self._last_commit().parts, key_filter)

    def compact(self) -> None:
        """Compact the table into a single part that any Parquet reader can use directly."""
        last = self._last_commit()
        if len(last.parts) > 1:
            self._rewrite_from(last, 0)

    def live_parts(self) -> list[str]:
        """Return the paths of the parts in the latest commit, or an empty list before the first merge."""
        return [self._part_path(part) for part in self._last_commit().parts]

    def _first_small_part(self, commit: _Commit) -> int:
        """Return the index of the first part to compact.

        An old part is skipped while it is larger than all newer parts combined, which limits write amplification.
        """
        sizes = [
            files.size(self._spark, self._part_path(part)) for part in commit.parts
        ]
        return next(
            (
                index
                for index, size in enumerate(sizes)
                if size <= sum(sizes[index + 1 :])
            ),
            len(sizes) - 2,
        )

    def _rewrite_from(self, last: _Commit, first: int) -> None:
        self._commit(
            last,
            parts=[
                *last.parts[:first],
                self._write_part(self._rows(last.parts[first:])),
            ],
        )

    def _rows(
        self,
        parts: list[str],
        key_filter: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        if not parts:
            raise MissingInputError(
                f"Missing input: nothing has been merged into {self._folder}"
            )
        df = self._spark.read.parquet(*map(self._part_path, parts))
        df = key_filter(df) if key_filter else df
        return df if len(parts) == 1 else self._combine(df)

    def _part_path(self, part: str) -> str:
        return f"{self._folder}/parts/{part}"

    def _write_part(self, rows: DataFrame) -> str:
        part = uuid.uuid4().hex
        rows.write.parquet(self._part_path(part))
        return part

    def _commit_path(self, number: int) -> str:
        return f"{self._folder}/commits/{number:012}.json"

    def _receipt_path(self, batch_id: str) -> str:
        return f"{self._folder}/batches/{uuid.uuid5(uuid.NAMESPACE_OID, batch_id).hex}.json"

    def _last_commit(self) -> _Commit:
        """Find the latest commit by exponential search. Commit numbers are contiguous, so no listing is needed."""

        def is_unused(number: int) -> bool:
            return not files.exists(self._spark, self._commit_path(number))

        upper_bound = 1
        while not is_unused(upper_bound):
            upper_bound *= 2
        commit_count = bisect_left(range(1, upper_bound), True, key=is_unused)
        return (
            _Commit(**files.read_marker(self._spark, self._commit_path(commit_count)))
            if commit_count
            else _Commit()
        )

    def _commit(self, last: _Commit, **updates: list[str] | str) -> _Commit:
        commit = replace(last, number=last.number + 1, **updates)
        files.write_marker(
            self._spark, self._commit_path(commit.number), asdict(commit)
        )
        return commit
