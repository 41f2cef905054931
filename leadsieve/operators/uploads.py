"""A client's bundle of CSV files with differing headers, as one table per role.

The input is one row (file_name, line_no, line) per record. Files are never handled one by one: a table with
a row per file says where each column stands, and every record is parsed by whichever task holds it. Only
the column names leave the cluster.
"""

from collections.abc import Collection, Iterable, Mapping, Sequence
from functools import cached_property

from pyspark.sql import DataFrame

from leadsieve.columns import FEATURES, LEAD_ID, TASK_DATES
from leadsieve.errors import InputError
from leadsieve.functions.csv_fields import field_count, fields, has_unclosed_quote
from leadsieve.functions.expressions import (
    function_call,
    with_columns,
    case_when,
    literal,
    literal_list,
    project,
    quoted,
    aggregate_by,
)
from leadsieve.functions.parsing import null_if_missing
from leadsieve.functions.schema import add_missing_columns
from leadsieve.operators.activity import task_rollup
from leadsieve.operators.dates import standardize_dates
from leadsieve.operators.headers import (
    UNKNOWN_ROLE,
    canonical_name_sql,
    disambiguate_names,
)
from leadsieve.operators.lookups import lookup_join, lookup_join_all
from leadsieve.operators.ordering import first_per_group, top_n_per_group
from leadsieve.runtime import checkpoint, break_codegen_stage

RECORD_KEY = ("file_name", "line_no")

# A file has the first role with a keyword in its lower-cased name.
ROLE_KEYWORDS = {
    "opportunity": ("opp",),
    "lead": ("lead", "prospect"),
    "task": ("task",),
    "account": ("account",),
    "user": ("user", "owner", "rep", "salesperson"),
    "contact": ("contact",),
}

# The table to be scored has the first of these roles that the bundle offers.
PRIMARY_ROLES = ("opportunity", "lead", "account", "contact", UNKNOWN_ROLE)

# How uploads say that a task is closed: a whole is_closed value, or else part of the status.
CLOSED_FLAGS = ("true", "1", "yes", "y", "closed", "done", "complete")
CLOSED_STATUS_SUBSTRINGS = ("closed", "won", "done", "complete")

TASK_KEYS = (LEAD_ID, "who_id")
TASK_DETAIL_COLUMNS = (
    "status",
    "is_closed",
    "priority",
    "created_date",
    "activity_date",
)
SCORING_DATE_COLUMNS = ("created_date", "activity_date", *TASK_DATES)
USER_DETAIL_COLUMNS = (
    "owner_role",
    "owner_department",
    "owner_is_active",
    "owner_hire_date",
)

# Per role, the possible keys of the primary table and of that role's table. On each side the first present is used.
JOIN_KEYS = {
    "task": (TASK_KEYS, TASK_KEYS),
    "user": (("lead_owner_id",), ("lead_owner_id", "user_id")),
    "account": (
        ("converted_account_id", "account_id"),
        ("account_id", "converted_account_id"),
    ),
}

SAMPLE_COLUMNS = 6
PREVIEW_ROWS = 10

# More distinct headers than this do not make a table; such files most likely lack their header lines.
MAX_COLUMNS = 10_000


class UploadBundle:
    """The files of one upload. ``roles`` corrects the role of files, by name, where the name misleads.

    ``date_formats`` are those, besides ``YYYY-MM-DD``, in which the files may give the dates of tasks.
    """

    def __init__(
        self,
        records: DataFrame,
        roles: Mapping[str, str] | None = None,
        date_formats: Sequence[str] = (),
    ):
        self._records = records
        self._date_formats = date_formats
        self._files = checkpoint(describe_files(records, roles or {}))

    def intake_summary(self) -> DataFrame:
        """Per file: its role, whether it is usable, empty or unreadable, and its size."""
        readable = {
            "row_count": "records - 1",
            "column_count": "size(headers)",
            "sample_columns": f"array_join(slice(headers, 1, {SAMPLE_COLUMNS}), ', ')",
        }
        details = {
            name: f"IF(state = 'unreadable', NULL, {sql})"
            for name, sql in readable.items()
        }
        return project(self._files, "file_name", "role", "state", **details)

    def header_mapping(self) -> DataFrame:
        """Per header field of a usable file, the column name that it is read under."""
        pairs = self._usable_files.selectExpr(
            "file_name", "posexplode(arrays_zip(headers, names)) AS (place, field)"
        )
        return project(
            pairs,
            "file_name",
            position="place + 1",
            header="field.headers",
            canonical="field.names",
        )

    def preview(self, size: int = PREVIEW_ROWS) -> DataFrame:
        """One row per header field of the first data lines of each usable file. Missing markers are null."""
        layouts = self._usable_files.select("file_name", "header_line", "headers")
        filled = self._records.filter("line != ''")
        first = top_n_per_group(
            filled, ["file_name"], "line_no", size + 1, "_line"
        ).join(layouts, "file_name")
        parsed = with_columns(
            first.filter("line_no > header_line"), _fields=fields("line")
        )
        return project(
            parsed.selectExpr("*", "posexplode(headers) AS (place, header)"),
            "file_name",
            row_no="_line - 1",
            line_no="line_no",
            position="place + 1",
            header="header",
            value=null_if_missing("get(_fields, place)"),
        )

    @property
    def primary_role(self) -> str:
        """The role of the table to be scored."""
        role = _first_available(PRIMARY_ROLES, self._columns)
        if role is None:
            raise InputError(
                f"The upload has no usable file with any of the roles {', '.join(PRIMARY_ROLES)}"
            )
        return role

    def table(self, role: str, only: Collection[str] | None = None) -> DataFrame:
        """The data lines of a role's usable files, stacked by column name, with all values as text.

        Missing markers, absent fields and columns that a file lacks are null. Where several headers of a file
        share a name, the leftmost value wins.
        """
        repeats = {
            name: most
            for name, most in self._columns.get(role, {}).items()
            if only is None or name in only
        }
        slots = {
            name: [f"_field_{index}_{repeat}" for repeat in range(most)]
            for index, (name, most) in enumerate(repeats.items())
        }
        places = {
            slot: _column_index_expr(name, repeat)
            for name, own in slots.items()
            for repeat, slot in enumerate(own)
        }
        layouts = project(
            self._usable_files.filter(f"role = {literal(role)}"),
            "file_name",
            "header_line",
            **places,
        )
        lines = lookup_join(self._records, layouts, ["file_name"], ["line_no"]).filter(
            "line_no > header_line AND line != ''"
        )
        # A generator keeps later filters from being pushed down with a parse of their own.
        parsed = with_columns(lines, _fields=f"explode(array({fields('line')}))")
        texts = with_columns(
            parsed, **{slot: f"get(_fields, {slot})" for slot in places}
        )
        names = disambiguate_names(slots, RECORD_KEY)
        values = {
            names[name]: function_call("coalesce", map(null_if_missing, own))
            for name, own in slots.items()
        }
        stacked = break_codegen_stage(project(texts, *RECORD_KEY, **values))
        return standardize_dates(stacked, SCORING_DATE_COLUMNS, self._date_formats)

    def task_rollup(self) -> DataFrame:
        """The task rollup of all task files; empty if none of them names a lead."""
        uploaded = self.table("task", (*TASK_KEYS, *TASK_DETAIL_COLUMNS))
        person = _first_available(TASK_KEYS, uploaded.columns) or LEAD_ID
        tasks = add_missing_columns(uploaded, (person, *TASK_DETAIL_COLUMNS))
        if tasks.filter("is_closed IS NOT NULL").isEmpty():
            is_closed = (
                f"lower(status) RLIKE {literal('|'.join(CLOSED_STATUS_SUBSTRINGS))}"
            )
        else:
            is_closed = f"lower(is_closed) IN ({literal_list(CLOSED_FLAGS)})"
        return task_rollup(tasks, person, is_closed)

    def joined(self) -> DataFrame:
        """The primary table with tasks, owners and accounts added, where both sides have a key for that.

        Added columns have their :meth:`added_name`. Rows are neither lost nor multiplied: of users or accounts
        with the same key, the first line counts.
        """
        primary, sides = self.table(self.primary_role), []
        for role, (own_keys, side_keys) in JOIN_KEYS.items():
            own_key = _first_available(own_keys, primary.columns)
            side_key = _first_available(side_keys, self._columns.get(role, {}))
            if own_key and side_key:
                side = self._one_row_per_key(role, side_key)
                added = {
                    self.added_name(name, role): quoted(name)
                    for name in side.columns
                    if name != side_key
                }
                sides.append((project(side, **{own_key: side_key}, **added), [own_key]))
        joined = lookup_join_all(primary, sides, RECORD_KEY)
        return project(joined, *dict.fromkeys([*primary.columns, *joined.columns]))

    def added_name(self, column: str, role: str) -> str:
        """A joined column is named ``COLUMN_ROLE``, with ``ROLE_`` before it if the primary table has that name."""
        own = {
            name.lower()
            for name in disambiguate_names(
                self._columns[self.primary_role], RECORD_KEY
            ).values()
        }
        name = f"{column}_{role}"
        if name.lower() in own:
            own |= {f"{other}_{role}".lower() for other in self._columns.get(role, {})}
        while name.lower() in own:
            name = f"{role}_{name}"
        return name

    def scoring_input(self) -> DataFrame:
        """:meth:`joined`, in which an added column stands in for a feature that the primary table lacks."""
        joined = self.joined()
        stand_ins = {
            added: name
            for name in (*FEATURES, *TASK_DATES)
            if name not in joined.columns
            and (
                added := _first_available(
                    [self.added_name(name, role) for role in JOIN_KEYS], joined.columns
                )
            )
        }
        return joined.withColumnsRenamed(stand_ins)

    def _one_row_per_key(self, role: str, key: str) -> DataFrame:
        if role == "task":
            return self.task_rollup().withColumnRenamed(LEAD_ID, key)
        lines = self.table(
            role, (key, *USER_DETAIL_COLUMNS) if role == "user" else None
        )
        return first_per_group(
            lines.filter(f"{key} IS NOT NULL"), [key], ", ".join(RECORD_KEY)
        ).drop(*RECORD_KEY)

    @property
    def _usable_files(self) -> DataFrame:
        return self._files.filter("state = 'usable'")

    @cached_property
    def _columns(self) -> dict[str, dict[str, int]]:
        """Per role, its column names from left to right, each with the most times that one file has it."""
        layouts = self._usable_files.selectExpr(
            "role", "names", "posexplode(names) AS (place, name)"
        )
        columns = aggregate_by(
            layouts,
            "role",
            "name",
            place="min(place)",
            most="max(size(filter(names, other -> other = name)))",
        )
        found = columns.orderBy("place", "name").limit(MAX_COLUMNS + 1).collect()
        if len(found) > MAX_COLUMNS:
            raise InputError(
                f"The upload has more than {MAX_COLUMNS} different headers"
            )
        by_role: dict[str, dict[str, int]] = {}
        for column in found:
            by_role.setdefault(column.role, {})[column.name] = column.most
        return by_role


def describe_files(records: DataFrame, roles: Mapping[str, str]) -> DataFrame:
    """One row per file, from a single partial aggregation of its records."""
    filled = with_columns(
        records, line="nullif(line, '')", line_no="IF(line != '', line_no, NULL)"
    )
    files = aggregate_by(
        filled,
        "file_name",
        records="count(line)",
        header_line="min(line_no)",
        header="min_by(line, line_no)",
        widest=f"max({field_count('line')})",
        broken=f"bool_or({has_unclosed_quote('line')})",
    )
    by_name = [
        (f"file_name = {literal(name)}", literal(role)) for name, role in roles.items()
    ]
    by_keyword = [
        (f"lower(file_name) RLIKE {literal('|'.join(keywords))}", literal(role))
        for role, keywords in ROLE_KEYWORDS.items()
    ]
    files = with_columns(
        files,
        role=case_when([*by_name, *by_keyword], literal(UNKNOWN_ROLE)),
        headers=fields("header"),
    )
    return with_columns(
        files,
        names=f"transform(headers, field -> {canonical_name_sql('field', 'role')})",
        state="""CASE WHEN records = 0 OR broken OR widest > size(headers) THEN 'unreadable'
                      WHEN records = 1 THEN 'empty' ELSE 'usable' END""",
    )


def _first_available(
    candidates: Iterable[str], available: Collection[str]
) -> str | None:
    return next((candidate for candidate in candidates if candidate in available), None)


def _column_index_expr(name: str, repeat: int) -> str:
    """SQL for where a file has a column for the given time, counted from 0; null if it has not."""
    return f"get(filter(sequence(0, size(names) - 1), at -> names[at] = {literal(name)}), {repeat})"
