"""Jobs that inspect, validate, join and score a client's upload of mixed CSV files.

``bundle_dir`` is a directory containing either the CSV files or their records in the ``upload_lines`` table.
``single_line`` declares that no field contains a line break, so each file can be split across Spark tasks.
"""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from leadsieve.columns import (
    CATEGORICAL_FEATURES,
    LEAD_ID,
    RECOMMENDATION_COLUMNS,
    REASON_COLUMNS,
    TASK_COUNTS,
    TASK_DATES,
)
from leadsieve.functions.expressions import with_columns, literal, project
from leadsieve.functions.schema import add_missing_columns
from leadsieve.models.selection import load_model
from leadsieve.operators.quarantine import ValidatedUpload
from leadsieve.operators.uploads import PREVIEW_ROWS, RECORD_KEY, UploadBundle
from leadsieve.plans.lead_lists import export_ranked, rank_wide_list
from leadsieve.runtime import run_concurrently
from leadsieve.sources import files
from leadsieve.sources.outputs import OutputWriter
from leadsieve.sources.records import read_records, write_records
from leadsieve.sources.tables import read_table, write_table

UPLOAD_LINES_FILE = "upload_lines.parquet"
VALIDATION_OUTPUTS = ("repaired", "repaired_files", "quarantine", "records_per_file")
IDENTITY_COLUMNS = (LEAD_ID, "name", "company")
MAIN_COLUMNS = (
    *IDENTITY_COLUMNS,
    "status",
    "lead_source",
    "lead_owner_id",
    "lead_age_days",
    "owner_tenure_days",
    "converted_account_id",
)

# Enrichment columns reported by the join: output name -> (source column, source table role, data type).
REPORTED_ENRICHMENT_COLUMNS = {
    **{name: (name, "task", "bigint") for name in TASK_COUNTS},
    **{name: (name, "task", "date") for name in TASK_DATES},
    **{name: (name, "user", "string") for name in ("owner_role", "owner_department")},
    **{
        f"{name}_account": (name, "account", "string")
        for name in ("name", "industry", "lead_owner_id")
    },
}


def open_bundle(
    spark: SparkSession,
    bundle_dir: str,
    roles: Mapping[str, str] | None = None,
    single_line: bool = False,
    date_formats: Sequence[str] = (),
) -> UploadBundle:
    """Load the upload bundle in ``bundle_dir``. ``roles`` overrides the roles inferred from file names."""
    return UploadBundle(_records(spark, bundle_dir, single_line), roles, date_formats)


def upload_intake_summary(
    spark: SparkSession, bundle_dir: str, single_line: bool = False
) -> DataFrame:
    """Summarize each file's inferred role, its size and whether it could be read."""
    return open_bundle(spark, bundle_dir, single_line=single_line).intake_summary()


def quarantine_upload_records(
    spark: SparkSession,
    bundle_dir: str,
    output_dir: str | None = None,
    single_line: bool = False,
    as_files: bool = False,
    roles: Mapping[str, str] | None = None,
) -> DataFrame:
    """Quarantine an upload's malformed records, write the rest and return each record's validation result.

    ``repaired`` is a table, written in parallel, that the other jobs accept as a bundle. ``as_files`` also writes
    it to ``repaired_files`` as CSV files with their original names, one task per file. The reports are
    ``quarantine`` and ``records_per_file``.
    """
    writer = OutputWriter(spark, output_dir)
    repaired_dir, csv_dir, *_ = (
        files.require_no_overlap(spark, writer.path(name), bundle_dir)
        for name in VALIDATION_OUTPUTS
    )
    validated = ValidatedUpload(_records(spark, bundle_dir, single_line), roles)
    repaired = write_table(validated.repaired(), f"{repaired_dir}/{UPLOAD_LINES_FILE}")
    if as_files:
        write_records(repaired, csv_dir)
    writer.reports(
        {"quarantine": validated.quarantined, "records_per_file": validated.file_report}
    )
    return validated.verdicts


def upload_preview(
    spark: SparkSession,
    bundle_dir: str,
    output_dir: str | None = None,
    size: int = PREVIEW_ROWS,
    single_line: bool = False,
) -> DataFrame:
    """Return the first rows of each usable file with its original headers, and report the skipped files."""
    bundle = open_bundle(spark, bundle_dir, single_line=single_line)
    skipped = (
        bundle.intake_summary().filter("state != 'usable'").select("file_name", "state")
    )
    OutputWriter(spark, output_dir).report("skipped_files", skipped)
    return bundle.preview(size)


def upload_header_mapping(
    spark: SparkSession, bundle_dir: str, single_line: bool = False
) -> DataFrame:
    """Return the mapping from each source header to its column name."""
    return open_bundle(spark, bundle_dir, single_line=single_line).header_mapping()


def upload_primary_rows(
    spark: SparkSession, bundle_dir: str, single_line: bool = False
) -> DataFrame:
    """Return the main columns of the primary table (the one to be scored), unioned across its files."""
    bundle = open_bundle(spark, bundle_dir, single_line=single_line)
    primary_df = with_columns(
        bundle.table(bundle.primary_role, MAIN_COLUMNS),
        role=literal(bundle.primary_role),
    )
    return project(
        add_missing_columns(primary_df, MAIN_COLUMNS),
        *RECORD_KEY,
        "role",
        *MAIN_COLUMNS,
    )


def upload_task_rollup(
    spark: SparkSession, bundle_dir: str, single_line: bool = False
) -> DataFrame:
    """Aggregate task activity per lead from task files with varying schemas and wording."""
    return open_bundle(spark, bundle_dir, single_line=single_line).task_rollup()


def upload_auto_join(
    spark: SparkSession, bundle_dir: str, single_line: bool = False
) -> DataFrame:
    """Return the primary table's rows enriched with columns from the task, user and account files."""
    primary_columns = (*IDENTITY_COLUMNS, "lead_owner_id")
    bundle = open_bundle(spark, bundle_dir, single_line=single_line)
    joined = add_missing_columns(bundle.joined(), primary_columns)
    enrichment_exprs = {
        name: (
            joined_name
            if (joined_name := bundle.added_name(source, role)) in joined.columns
            else f"CAST(NULL AS {data_type})"
        )
        for name, (source, role, data_type) in REPORTED_ENRICHMENT_COLUMNS.items()
    }
    return project(joined, *RECORD_KEY, *primary_columns, **enrichment_exprs)


def score_upload_bundle(
    spark: SparkSession,
    bundle_dir: str,
    output_dir: str | None = None,
    model_path: str | None = None,
    roles: Mapping[str, str] | None = None,
    single_line: bool = False,
    repair: bool = False,
    date_formats: Sequence[str] = (),
) -> DataFrame:
    """Join, rank and explain an upload; export all columns and return the main ones.

    The intake summary, which lists the skipped files, is written even if nothing can be scored. With ``repair``,
    malformed records are quarantined first so that their files need not be skipped. ``date_formats``, such as
    ``us=MM/dd/yyyy``, are tried when parsing task dates.
    """
    writer = OutputWriter(spark, output_dir)
    model = load_model(spark, model_path) if model_path else None
    if repair:
        quarantine_upload_records(
            spark, bundle_dir, writer.folder, single_line, roles=roles
        )
        bundle_dir = writer.path("repaired")
    bundle = open_bundle(spark, bundle_dir, roles, single_line, date_formats)
    write_intake_report = partial(
        writer.report, "intake_summary", bundle.intake_summary()
    )
    _, scoring_df = run_concurrently(spark, [write_intake_report, bundle.scoring_input])
    ranked = export_ranked(
        rank_wide_list(scoring_df, RECORD_KEY, model), writer.path("ranked_leads")
    )
    return project(
        add_missing_columns(ranked, IDENTITY_COLUMNS),
        *RECORD_KEY,
        "rank",
        *IDENTITY_COLUMNS,
        *CATEGORICAL_FEATURES,
        "task_count",
        "priority_score",
        "priority_percentile",
        "model_probability",
        *RECOMMENDATION_COLUMNS,
        *REASON_COLUMNS,
    )


def _records(spark: SparkSession, bundle_dir: str, single_line: bool) -> DataFrame:
    table_path = f"{bundle_dir}/{UPLOAD_LINES_FILE}"
    return (
        read_table(spark, table_path)
        if files.exists(spark, table_path)
        else read_records(spark, bundle_dir, single_line)
    )
