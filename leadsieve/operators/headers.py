"""Map inconsistently spelled headers from external systems to canonical column names."""

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from leadsieve.columns import FEATURES, LEAD_ID, RANKING_COLUMNS, TASK_DATES
from leadsieve.functions.expressions import function_call, project, quoted, map_lookup
from leadsieve.functions.text import WHITESPACE, trimmed

UNKNOWN_ROLE = "unknown"

# Headers are lowercased and stripped of these characters before comparison.
IGNORED_CHARS_PATTERN = "[^a-z0-9]+"

CANONICAL_NAMES = (
    *FEATURES,
    LEAD_ID,
    "account_id",
    "converted_account_id",
    "user_id",
    "who_id",
    "company",
    "company_norm",
)

# Names that external systems use for the canonical columns.
SYNONYMS = {
    "status": ("lead status", "stage", "lead stage"),
    "lead_source": ("source", "channel"),
    "lead_owner_id": ("owner id", "assigned to", "owner", "rep"),
    "owner_role": ("role", "rep role", "sales role"),
    "task_count": ("tasks",),
    "open_task_count": ("open tasks",),
    "closed_task_count": ("closed tasks",),
    "high_priority_task_count": ("priority tasks",),
    "lead_age_days": ("age days",),
    "owner_tenure_days": ("tenure days",),
    "days_since_last_task_created": ("last task created days",),
    "days_since_last_task_activity": ("last task activity days",),
    "task_count_per_owner_day_clean": ("task count per owner day",),
}

# Columns that the jobs recognize only by exact name.
VERBATIM_NAMES = (
    "name",
    "industry",
    "owner_department",
    "owner_is_active",
    "owner_hire_date",
    "is_closed",
    "priority",
    "created_date",
    "activity_date",
    *TASK_DATES,
)


def _normalize_header(header: str) -> str:
    return re.sub(IGNORED_CHARS_PATTERN, "", header.lower())


ALIASES = {
    _normalize_header(alias): name
    for name in CANONICAL_NAMES
    for alias in (name, *SYNONYMS.get(name, ()))
}


def get_canonical_name(header: str, role: str = "lead") -> str:
    """Return a header's canonical name. ``id`` is prefixed with the table's role; unknown headers are only trimmed."""
    if _normalize_header(header) == "id" and role != UNKNOWN_ROLE:
        return f"{role}_id"
    return ALIASES.get(_normalize_header(header), header.strip(WHITESPACE))


def canonical_name_sql(header: str, role: str) -> str:
    """Return the SQL equivalent of :func:`get_canonical_name`, for headers stored as column values."""
    normalized_expr = f"regexp_replace(lower({header}), '{IGNORED_CHARS_PATTERN}', '')"
    canonical_expr = (
        f"coalesce({map_lookup(normalized_expr, ALIASES)}, {trimmed(header)})"
    )
    return f"IF({normalized_expr} = 'id' AND {role} != '{UNKNOWN_ROLE}', {role} || '_id', {canonical_expr})"


def disambiguate_names(
    names: Iterable[str], reserved: Iterable[str] = ()
) -> dict[str, str]:
    """Map each canonical name to a collision-free column name, which is nearly always the name itself.

    Spark column names are case-insensitive, and internal columns start with an underscore. A name that could
    collide with another column, a ranking output or one of ``reserved`` gets the prefix ``input_``.
    """
    names = list(dict.fromkeys(names))
    known_names = {*CANONICAL_NAMES, *VERBATIM_NAMES}
    used_names = {"", *known_names, *RANKING_COLUMNS, "display_name", *reserved}
    name_mapping = {}
    for name in names:
        candidate = name
        while name not in known_names and (
            candidate.lower() in used_names or candidate.startswith("_")
        ):
            candidate = f"input_{candidate}"
        used_names.add(candidate.lower())
        name_mapping[name] = candidate
    return name_mapping


def canonicalize_columns(
    df: DataFrame, headers: Sequence[str] | None = None, kept: Sequence[str] = ()
) -> DataFrame:
    """Rename a lead list's columns to canonical names. Columns that map to the same name are coalesced left to right.

    ``headers`` overrides the names of the leading columns; ``kept`` lists the rest, which pass through unchanged.
    """
    source_columns: dict[str, list[str]] = {}
    for header, column in zip(headers or df.columns, df.columns):
        source_columns.setdefault(get_canonical_name(header), []).append(quoted(column))
    coalesce_exprs = {
        output_name: function_call("coalesce", source_columns[name])
        for name, output_name in disambiguate_names(source_columns).items()
    }
    return project(df, *kept, **coalesce_exprs)
