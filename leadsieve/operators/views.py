"""Sales-facing views: summary counts, shortlists, call lists and lead details."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from leadsieve.columns import (
    CONVERTED,
    FEATURES,
    LEAD_ID,
    RECOMMENDATION_COLUMNS,
    PRIORITY_COLUMNS,
    REASON_COLUMNS,
)
from leadsieve.errors import InputError
from leadsieve.functions.expressions import (
    function_call,
    with_columns,
    literal,
    explode_structs,
    project,
    quoted,
    named_struct,
    aggregate_by,
    map_lookup,
)
from leadsieve.functions.schema import existing_columns
from leadsieve.functions.text import fixed_decimals, short_decimals
from leadsieve.operators.ordering import first_per_group, top_n_per_group
from leadsieve.operators.weights import ACTIONS

ALL_BUCKETS = "All"
DEFAULT_LIST_SIZE = 25
SHORTLIST_SIZES = range(10, 201)

LEAD_IDENTITY_COLUMNS = (LEAD_ID, "lead_owner_id", "name", "company")
DISPLAY_NAME_COLUMNS = ("name", "company", LEAD_ID, "lead_owner_id")
SEARCH_COLUMNS = (
    "display_name",
    "lead_owner_id",
    "lead_source",
    "status",
    "owner_role",
    "name",
    "company",
)
SHORTLIST_COLUMNS = (
    "rank",
    "display_name",
    "lead_source",
    "status",
    "owner_role",
    "model_probability",
    "priority_score",
    *RECOMMENDATION_COLUMNS,
)
REVIEW_COLUMNS = ("rank", *LEAD_IDENTITY_COLUMNS, *SHORTLIST_COLUMNS[1:], "xai_summary")
LOOKUP_COLUMNS = (
    "rank",
    "display_name",
    LEAD_ID,
    "name",
    "company",
    "lead_owner_id",
    *SHORTLIST_COLUMNS[2:],
    *REASON_COLUMNS,
)
DETAIL_COLUMNS = (
    "display_name",
    LEAD_ID,
    "name",
    "company",
    *FEATURES,
    "model_probability",
    *PRIORITY_COLUMNS,
    *REASON_COLUMNS,
)
DETAIL_DECIMALS = 4


def with_display_name(ranked: DataFrame) -> DataFrame:
    """Add a ``display_name`` column, such as ``Acme | Hot | 81.3``."""
    name_expr = function_call(
        "coalesce", [*existing_columns(ranked, DISPLAY_NAME_COLUMNS), "'Lead'"]
    )
    score_expr = fixed_decimals("priority_score", 1)
    return with_columns(
        ranked,
        display_name=f"concat_ws(' | ', {name_expr}, priority_bucket, {score_expr})",
    )


def best_row_per_lead(ranked: DataFrame) -> DataFrame:
    """Deduplicate leads, keeping the best-ranked row, and add the display name. Ranks are not renumbered."""
    return with_display_name(
        first_per_group(ranked, existing_columns(ranked, LEAD_IDENTITY_COLUMNS), "rank")
    )


def bucket_counts(scored: DataFrame) -> DataFrame:
    """Return a single row with the total lead count and the count per bucket."""
    count_exprs = {
        bucket.lower(): f"count_if(priority_bucket = {literal(bucket)})"
        for bucket in ACTIONS
    }
    return aggregate_by(scored, total="count(*)", **count_exprs)


def filter_by_bucket(scored: DataFrame, bucket: str) -> DataFrame:
    """Return the leads in the given bucket, or every lead for ``All``."""
    if bucket not in (*ACTIONS, ALL_BUCKETS):
        raise InputError(
            f"The bucket must be one of {', '.join(ACTIONS)} or {ALL_BUCKETS}, not {bucket!r}"
        )
    return (
        scored
        if bucket == ALL_BUCKETS
        else scored.filter(f"priority_bucket = {literal(bucket)}")
    )


def search_leads(
    leads: DataFrame, query: str, *, as_pattern: bool = False
) -> DataFrame:
    """Return the leads with ``query`` in any searchable column, ignoring case. A blank query matches every lead.

    The query is matched literally, or as a regular expression if ``as_pattern`` is set.
    """
    query = query.strip()
    if not query:
        return leads
    pattern = literal(f"(?iu){query}")
    conditions = (
        (
            f"regexp_like({column}, {pattern})"
            if as_pattern
            else f"contains(lower({column}), lower({literal(query)}))"
        )
        for column in existing_columns(leads, SEARCH_COLUMNS)
    )
    return leads.filter(" OR ".join(conditions))


def shortlist(
    ranked: DataFrame,
    bucket: str = ALL_BUCKETS,
    search: str = "",
    size: int = DEFAULT_LIST_SIZE,
) -> DataFrame:
    """Return the top-ranked distinct leads in a bucket that match the search text."""
    return shortlist_from_deduplicated(best_row_per_lead(ranked), bucket, search, size)


def shortlist_from_deduplicated(
    deduplicated: DataFrame, bucket: str, search: str, size: int
) -> DataFrame:
    """Like :func:`shortlist`, for leads already deduplicated by :func:`best_row_per_lead`."""
    if size not in SHORTLIST_SIZES:
        raise InputError(
            f"A shortlist holds {SHORTLIST_SIZES[0]} to {SHORTLIST_SIZES[-1]} leads, not {size}"
        )
    candidates = search_leads(filter_by_bucket(deduplicated, bucket), search)
    return project(candidates, *SHORTLIST_COLUMNS).orderBy("rank").limit(size)


def with_bucket_count_and_position(
    leads: DataFrame, counts: DataFrame, shortlisted: DataFrame
) -> DataFrame:
    """Add ``bucket_count`` from :func:`bucket_counts`, and ``shortlist_place`` for shortlisted leads."""
    counts_row = counts.first()
    # The unpartitioned window and the broadcast are safe because SHORTLIST_SIZES caps the row count.
    positions = project(
        shortlisted, "rank", shortlist_place="row_number() OVER (ORDER BY rank)"
    )
    count_expr = map_lookup(
        "priority_bucket", {bucket: counts_row[bucket.lower()] for bucket in ACTIONS}
    )
    return with_columns(leads, bucket_count=f"bigint({count_expr})").join(
        broadcast(positions), "rank", "left"
    )


def lead_detail(
    ranked: DataFrame, rank: int, columns: Sequence[str] = DETAIL_COLUMNS
) -> DataFrame:
    """Return the non-null ``columns`` of the lead with the given rank as (field, value) rows."""
    return unpivot_non_empty_fields(
        with_display_name(ranked.filter(col("rank") == rank)), columns
    )


def unpivot_non_empty_fields(
    leads: DataFrame, value_columns: Sequence[str], *id_columns: str
) -> DataFrame:
    """Unpivot ``value_columns`` into (field, value) rows, keeping ``id_columns`` and dropping null values."""
    value_exprs = {
        name: (
            quoted(name)
            if dtype == "string"
            else short_decimals(quoted(name), DETAIL_DECIMALS)
        )
        for name, dtype in project(
            leads, *existing_columns(leads, value_columns)
        ).dtypes
    }
    structs = (
        named_struct(field=literal(name), value=value)
        for name, value in value_exprs.items()
    )
    return leads.selectExpr(*id_columns, explode_structs(structs)).filter(
        "value IS NOT NULL"
    )


def call_lists(scorecard: DataFrame, size: int = DEFAULT_LIST_SIZE) -> DataFrame:
    """Return each owner's highest-scoring unconverted leads."""
    open_leads = scorecard.filter(
        f"coalesce({CONVERTED}, 0) = 0 AND lead_owner_id IS NOT NULL"
    )
    top_leads = top_n_per_group(
        open_leads,
        ["lead_owner_id"],
        f"priority_score DESC, {LEAD_ID}",
        size,
        "position",
    )
    return project(
        top_leads,
        "lead_owner_id",
        "position",
        LEAD_ID,
        "priority_score",
        *RECOMMENDATION_COLUMNS,
    )
