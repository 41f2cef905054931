"""Convert raw CRM exports to typed tables with entity-specific column names."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame

from leadsieve.functions.expressions import (
    function_call,
    with_columns,
    project,
    aggregate_by,
)
from leadsieve.functions.text import trimmed
from leadsieve.sources.schemas import EVENTS, EXPORTED_AT, LEADS, USERS, Entity

# Manually entered fields, which may have leading or trailing whitespace.
LEAD_TEXT_COLUMNS = (
    "first_name",
    "last_name",
    "company",
    "email",
    "phone",
    "status",
    "lead_source",
)

OWNER_CONTEXT_COLUMNS = (
    "first_name",
    "last_name",
    "name",
    "title",
    "role",
    "department",
    "is_active",
    "hire_date",
)


def standardize_table(
    raw: DataFrame, entity: Entity, *passthrough_cols: str
) -> DataFrame:
    """Parse the date, timestamp and boolean columns of a raw table and rename its columns. No rows are dropped."""
    return project(
        raw,
        *passthrough_cols,
        **{
            entity.processed_name(column): entity.parsed(column)
            for column in entity.columns
        },
    )


def deduplicate_by_id(raw: DataFrame) -> DataFrame:
    """Keep one row per id, assuming rows with the same id are exact duplicates."""
    return raw.dropDuplicates(["id"])


def latest_versions(raw: DataFrame, count_as: str | None = None) -> DataFrame:
    """Return the most recently exported row per id, breaking ties by the greatest values in column order.

    The result does not depend on row order, so it can be computed incrementally. If ``count_as`` is given, add a
    column of that name with the number of input rows per id.
    """
    order_cols = sorted(
        (name for name in raw.columns if name != "id"),
        key=lambda name: name != EXPORTED_AT,
    )
    latest_df = aggregate_by(
        raw,
        "id",
        _latest=f"max({function_call('struct', order_cols)})",
        _copies="count(*)",
    )
    select_exprs = {
        name: name if name == "id" else f"_latest.{name}" for name in raw.columns
    }
    return project(
        latest_df, **select_exprs, **({count_as: "_copies"} if count_as else {})
    )


def clean_leads(leads: DataFrame) -> DataFrame:
    """Standardize leads and trim their text columns."""
    return with_columns(
        standardize_table(leads, LEADS),
        **{column: trimmed(column) for column in LEAD_TEXT_COLUMNS},
    )


def clean_events(events: DataFrame) -> DataFrame:
    """Deduplicate and standardize events, adding the duration in whole minutes (null if the end precedes the start)."""
    # Subtracting local timestamps ignores the session time zone; timestampdiff would apply its DST rules.
    seconds = "bigint(event_end_datetime - event_start_datetime)"
    return with_columns(
        standardize_table(deduplicate_by_id(events), EVENTS),
        duration_minutes=f"IF({seconds} >= 0, {seconds} div 60, NULL)",
    )


def build_owner_context(users: DataFrame) -> DataFrame:
    """Build a lookup table of the owner attributes available to leads, keyed by ``lead_owner_id``."""
    return project(
        users,
        lead_owner_id="id",
        **{f"owner_{column}": USERS.parsed(column) for column in OWNER_CONTEXT_COLUMNS},
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
