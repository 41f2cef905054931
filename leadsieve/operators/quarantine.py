"""Quarantine malformed records in an upload so that one bad record does not fail the whole file."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from leadsieve.functions.csv_fields import EXTRA_FIELDS, OPEN_QUOTE, field_count_or_null
from leadsieve.functions.expressions import (
    with_columns,
    case_when,
    literal,
    literal_list,
    project,
    aggregate_by,
)
from leadsieve.operators.lookups import lookup_join
from leadsieve.operators.uploads import RECORD_KEY, describe_files
from leadsieve.runtime import checkpoint, spill

# Order matters: the first matching condition determines a record's validation status (``verdict``).
ERROR_CONDITIONS = {
    "bad_header": "width IS NULL",
    OPEN_QUOTE: "field_count IS NULL",
    EXTRA_FIELDS: "field_count > width",
}
STATUS_CONDITIONS = {**ERROR_CONDITIONS, "short": "field_count < width", "ok": "true"}
IS_QUARANTINED = f"verdict IN ({literal_list(ERROR_CONDITIONS)})"


class ValidatedUpload:
    """Record-level validation results for an upload.

    ``verdicts`` holds (file_name, line_no, role, line, field_count, verdict) for each record after a file's header.
    Takes the same input as :class:`~leadsieve.operators.uploads.UploadBundle`. Each record is validated once, by the
    task that processes its partition, and is either accepted or quarantined. Null and empty lines are skipped.
    """

    def __init__(self, records: DataFrame, roles: Mapping[str, str] | None = None):
        file_metadata = with_columns(
            describe_files(records, roles or {}), width=field_count_or_null("header")
        )
        self._files = checkpoint(
            file_metadata.select("file_name", "role", "header_line", "header", "width")
        )
        with_metadata = lookup_join(
            records.filter("line != ''"),
            self._files.drop("header"),
            ["file_name"],
            ["line_no"],
        )
        with_field_counts = with_columns(
            with_metadata.filter("line_no > header_line"),
            field_count=field_count_or_null("line"),
        )
        status_expr = case_when(
            (condition, literal(status))
            for status, condition in STATUS_CONDITIONS.items()
        )
        self.verdicts = spill(
            project(
                with_field_counts,
                *RECORD_KEY,
                "role",
                "line",
                "field_count",
                verdict=status_expr,
            )
        )

    def quarantined(self) -> DataFrame:
        """Return the quarantined records with their file name, line number and error type."""
        return self.verdicts.filter(IS_QUARANTINED).select(
            *RECORD_KEY, "verdict", "line"
        )

    def repaired(self) -> DataFrame:
        """Return (file_name, line_no, line) for the accepted records and the headers of the files they came from."""
        accepted = self.verdicts.filter(f"NOT {IS_QUARANTINED}").select(
            *RECORD_KEY, "line"
        )
        headers = self._files.join(
            accepted.select("file_name").distinct(), "file_name", "left_semi"
        )
        return accepted.union(headers.select("file_name", "header_line", "header"))

    def file_report(self) -> DataFrame:
        """Return accepted, quarantined and per-status record counts for each file, including files with no records."""
        count_exprs = {
            "kept": f"count_if(NOT {IS_QUARANTINED})",
            "quarantined": f"count_if({IS_QUARANTINED})",
            **{
                status: f"count_if(verdict = {literal(status)})"
                for status in STATUS_CONDITIONS
            },
        }
        file_counts = aggregate_by(self.verdicts, "file_name", **count_exprs)
        return (
            self._files.select("file_name", "role")
            .join(file_counts, "file_name", "left")
            .fillna(0, list(count_exprs))
        )
