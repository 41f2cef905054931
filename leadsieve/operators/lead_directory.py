"""Look up leads in a ranked list by id, name or company.

A saved directory consists of two Parquet tables with Bloom filters. ``keys`` is sorted by search key, and ``leads``
preserves the input order, which is rank order for an export. Lookup predicates are pushed down into both scans, so a
request reads only a few row groups regardless of the list's size.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from leadsieve.columns import LEAD_ID
from leadsieve.functions.expressions import (
    function_call,
    with_columns,
    literal_list,
    project,
)
from leadsieve.functions.schema import add_missing_columns
from leadsieve.functions.text import normalize_label, trimmed
from leadsieve.operators.lookups import filter_by_keys
from leadsieve.operators.ordering import POSITION, rank_rows
from leadsieve.runtime import checkpoint
from leadsieve.sources import files
from leadsieve.sources.tables import read_table, write_table

NAME_COLUMNS = ("name", "company")
MATCH_KEY = ("request", "match_no")

# Small row groups let a lookup skip more of a file.
TABLE_WRITE_OPTIONS = {
    "parquet.block.size": str(16 * 1024 * 1024),
    "parquet.bloom.filter.adaptive.enabled": "true",
}
LEAD_WRITE_OPTIONS = {
    **TABLE_WRITE_OPTIONS,
    "parquet.bloom.filter.enabled#rank": "true",
    "parquet.enable.dictionary#rank": "false",
}
KEY_WRITE_OPTIONS = {
    **TABLE_WRITE_OPTIONS,
    "parquet.bloom.filter.enabled#key": "true",
    "parquet.enable.dictionary#key": "false",
}

# Up to this many lookup values are pushed down as an IN filter; larger sets use a semi join.
MAX_PUSHDOWN_VALUES = 1000

MARKER_FILE = "keys/_directory.json"


@dataclass(frozen=True)
class LeadDirectory:
    """A ranked list (``leads``) and its search index (``keys``), with one row (key, rank) per lead and search key."""

    leads: DataFrame
    keys: DataFrame

    @classmethod
    def of(cls, ranked_df: DataFrame) -> "LeadDirectory":
        """Build a directory from a list with unique ranks. Until it is saved, each lookup takes two full scans."""
        searchable_df = add_missing_columns(ranked_df, (LEAD_ID, *NAME_COLUMNS))
        return cls(
            ranked_df,
            project(
                searchable_df,
                key=_explode_search_keys(LEAD_ID, *NAME_COLUMNS),
                rank="rank",
            ),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LeadDirectory | None":
        """Load the directory at ``path``, or return None if its marker file is missing."""
        if files.read_marker(spark, f"{path}/{MARKER_FILE}") is None:
            return None
        return cls(
            read_table(spark, f"{path}/leads"), read_table(spark, f"{path}/keys")
        )

    def save(self, path: str) -> "LeadDirectory":
        """Overwrite the directory at ``path`` and return it. The list is read once; keys are built from the saved rows.

        The marker is removed first, by truncating the keys table, and is rewritten last.
        """
        write_table(self.keys.limit(0), f"{path}/keys")
        leads_df = write_table(self.leads, f"{path}/leads", LEAD_WRITE_OPTIONS)
        keys_df = write_table(
            LeadDirectory.of(leads_df).keys.orderBy("key", "rank"),
            f"{path}/keys",
            KEY_WRITE_OPTIONS,
        )
        files.write_marker(
            leads_df.sparkSession,
            f"{path}/{MARKER_FILE}",
            {"columns": leads_df.columns},
        )
        return LeadDirectory(leads_df, keys_df)

    def look_up(self, requests_df: DataFrame) -> DataFrame:
        """Return the matching leads for each distinct ``request``, numbered in rank order as ``match_no``.

        A lead matches on its exact id, or on its full name or company, ignoring case and surrounding whitespace. Null
        and blank requests match nothing. An unmatched request yields one row with ``match_no`` 0. Numbering a
        request's matches is distributed across tasks, since one company may account for a large share of the list.
        """
        distinct_requests_df = requests_df.select("request").distinct()
        request_keys_df = checkpoint(
            with_columns(
                distinct_requests_df, key=_explode_search_keys("request", "request")
            )
        )
        matched_ranks_df = (
            _with_any(self.keys, request_keys_df.select("key"))
            .join(request_keys_df, "key")
            .select("request", "rank")
            .distinct()
        )
        matches_df = checkpoint(
            project(
                rank_rows(matched_ranks_df, "rank", within=["request"]),
                "request",
                "rank",
                match_no=POSITION,
            )
        )
        leads_df = _with_any(self.leads, matches_df.select("rank"))
        leads_df = leads_df.toDF(
            *(
                f"input_{name}" if name.lower() in MATCH_KEY else name
                for name in leads_df.columns
            )
        )
        unmatched_df = with_columns(
            distinct_requests_df.join(
                matches_df.filter("match_no = 1"), "request", "left_anti"
            ),
            match_no="0L",
        )
        return project(
            matches_df.join(leads_df, "rank").unionByName(unmatched_df, True),
            *MATCH_KEY,
            *leads_df.columns,
        )


def _explode_search_keys(id_column: str, *names: str) -> str:
    """Return SQL that yields one row per search key. Ids are not normalized, so ids and names get separate prefixes."""
    id_key_expr = f"IF({trimmed(id_column)} != '', 'id:' || {id_column}, NULL)"
    name_key_exprs = (
        f"'name:' || nullif({normalize_label(name)}, '')" for name in names
    )
    return f"explode(array_distinct(array_compact({function_call('array', [id_key_expr, *name_key_exprs])})))"


def _with_any(table: DataFrame, values: DataFrame) -> DataFrame:
    """Filter ``table`` to the rows that match ``values``, a materialized single-column DataFrame."""
    pushdown_values = [
        value for (value,) in values.limit(MAX_PUSHDOWN_VALUES + 1).collect()
    ]
    if len(pushdown_values) > MAX_PUSHDOWN_VALUES:
        return filter_by_keys(table, values)
    return table.filter(
        f"{values.columns[0]} IN ({literal_list(pushdown_values)})"
        if pushdown_values
        else "false"
    )
