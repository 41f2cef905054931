"""Account-level contact and event features, and lead-to-account matching by company name.

Contacts and events are aggregated per account before they are joined to leads, so large accounts cause no join fan-out.
"""

from pyspark.sql import DataFrame

from leadsieve.columns import CONVERTED, DAY_COUNTS, LEAD_ID, TASK_COUNTS
from leadsieve.functions.expressions import with_columns, literal, project, aggregate_by
from leadsieve.functions.numeric import days_between, total
from leadsieve.functions.parsing import is_true, to_date
from leadsieve.functions.text import company_key
from leadsieve.operators.cleaning import standardize_table, union_all, deduplicate_by_id
from leadsieve.operators.long_form import unpivot_strings
from leadsieve.operators.lookups import lookup_join
from leadsieve.runtime import checkpoint
from leadsieve.sources.schemas import ACCOUNTS

ACCOUNT_ID_PREFIX = "001"

# Maps each count column name to the lowercase event type it counts.
MEETING_TYPES = {
    "demo": "demo",
    "meeting": "meeting",
    "onsite": "onsite visit",
    "qbr": "qbr",
}

DIRECT_COUNTS = {
    f"account_{kind}_count": kind
    for kind in ("event", "demo", "meeting", "onsite", "qbr")
}
CONTACT_COUNTS = {
    f"contact_{kind}_count": kind for kind in ("event", "demo", "meeting", "qbr")
}

# These default to 0 for leads without a matched account. Account attributes, such as employee count, stay null.
ACTIVITY_COUNTS = (
    "contact_count",
    "primary_contact_count",
    *DIRECT_COUNTS,
    *CONTACT_COUNTS,
)


def aggregate_contacts(contacts: DataFrame) -> DataFrame:
    """Aggregate contacts per account: counts, distinct departments and titles, and the most frequent lead source.

    Uses a two-stage aggregation because ``mode`` would buffer all of an account's values in a single task.
    """
    parsed_df = with_columns(
        contacts.filter("account_id IS NOT NULL"),
        main=is_true("is_primary"),
        day=to_date("created_date"),
    )
    unpivoted_df = unpivot_strings(
        parsed_df, ["lead_source", "department", "title"], "account_id", "main", "day"
    )
    is_source, is_department, is_title = (f"slot = {slot}" for slot in range(3))
    value_counts_df = aggregate_by(
        unpivoted_df,
        "account_id",
        "slot",
        "value",
        n="count(*)",
        main="count_if(main)",
        day="max(day)",
    )
    return aggregate_by(
        value_counts_df,
        "account_id",
        contact_count=f"sum(n) FILTER (WHERE {is_source})",
        primary_contact_count=f"sum(main) FILTER (WHERE {is_source})",
        unique_contact_departments=f"count(value) FILTER (WHERE {is_department})",
        unique_contact_titles=f"count(value) FILTER (WHERE {is_title})",
        lead_source_contact_mode=f"min_by(value, struct(-n, value)) FILTER (WHERE {is_source} AND value IS NOT NULL)",
        last_contact_created_date="max(day)",
    )


def build_account_contact_context(
    accounts: DataFrame, contacts: DataFrame
) -> DataFrame:
    """Return one row per account with its attributes and contact aggregates, which are null if it has no contacts."""
    return standardize_table(deduplicate_by_id(accounts), ACCOUNTS).join(
        aggregate_contacts(contacts), "account_id", "left"
    )


def aggregate_account_events(events: DataFrame) -> DataFrame:
    """Aggregate the events linked directly to each account through ``what_id``."""
    counts_df = _count_meetings(
        events.filter(f"startswith(what_id, {literal(ACCOUNT_ID_PREFIX)})"), "what_id"
    )
    return project(
        counts_df, account_id="what_id", **DIRECT_COUNTS, last_account_event_date="day"
    )


def aggregate_contact_events(events: DataFrame, contacts: DataFrame) -> DataFrame:
    """Aggregate the events linked to each account's contacts through ``who_id``."""
    contact_accounts_df = project(
        deduplicate_by_id(contacts), "account_id", who_id="id"
    ).filter("account_id IS NOT NULL")
    return aggregate_by(
        _count_meetings(events, "who_id").join(contact_accounts_df, "who_id"),
        "account_id",
        **{name: f"sum({kind})" for name, kind in CONTACT_COUNTS.items()},
        last_contact_event_date="max(day)",
    )


def build_account_event_features(
    accounts: DataFrame, contacts: DataFrame, events: DataFrame
) -> DataFrame:
    """Return one row per account with its direct and contact event aggregates. An event may be counted in both."""
    return _with_meeting_rollups(
        project(accounts, account_id="id").distinct(), contacts, events
    )


def build_account_name_lookup(accounts: DataFrame) -> DataFrame:
    """Return the smallest account ID and the number of accounts for each non-empty normalized name."""
    normalized_df = (
        project(accounts, "id", company_norm=company_key("name"))
        .filter("company_norm != ''")
        .distinct()
    )
    return aggregate_by(
        normalized_df, "company_norm", account_id="min(id)", candidate_count="count(*)"
    )


def with_matched_account(leads: DataFrame, accounts: DataFrame) -> DataFrame:
    """Match each lead to at most one account by ``company``, adding ``company_norm``, ``account_id`` and ``candidate_count``."""
    keyed_df = with_columns(leads, company_norm=company_key("company"))
    return lookup_join(
        keyed_df, build_account_name_lookup(accounts), ["company_norm"], [LEAD_ID]
    ).fillna(0, "candidate_count")


def compute_account_match_rate(leads: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return a one-row summary of how many raw leads match an account by name, using per-name counts to avoid a join."""
    names_df = union_all(
        [
            project(leads, key=company_key("company"), is_lead="true"),
            project(accounts, key=company_key("name"), is_lead="false"),
        ]
    )
    name_counts_df = aggregate_by(
        names_df, "key", leads="count_if(is_lead)", accounts="count_if(NOT is_lead)"
    )
    totals_df = aggregate_by(
        name_counts_df,
        lead_rows=total("leads"),
        account_rows=total("accounts"),
        matched=total("IF(accounts > 0 AND key != '', leads, 0)"),
    )
    return with_columns(
        totals_df,
        unmatched="lead_rows - matched",
        match_rate="try_divide(matched, lead_rows)",
    )


def enrich_master(
    master: DataFrame, accounts: DataFrame, contacts: DataFrame, events: DataFrame
) -> DataFrame:
    """Enrich the lead master table, which must include ``company``, with the features of each lead's matched account.

    The account features are assembled first so that the leads are joined only once.
    """
    account_features_df = _with_meeting_rollups(
        build_account_contact_context(accounts, contacts), contacts, events
    ).drop("account_name")
    lookup_df = (
        build_account_name_lookup(accounts)
        .drop("candidate_count")
        .join(account_features_df, "account_id")
    )
    matched_df = lookup_join(
        with_columns(master, company_norm=company_key("company")),
        lookup_df,
        ["company_norm"],
        [LEAD_ID],
    )
    recency_cols = {
        "days_since_last_contact_created": "last_contact_created_date",
        "days_since_last_account_event": "last_account_event_date",
    }
    enriched_df = with_columns(
        matched_df,
        **{name: f"coalesce({name}, 0)" for name in ACTIVITY_COUNTS},
        **{
            name: days_between(date_col, "lead_created_date")
            for name, date_col in recency_cols.items()
        },
        account_is_active="int(account_is_active)",
    )
    return project(
        enriched_df,
        LEAD_ID,
        "company",
        "company_norm",
        "status",
        "lead_source",
        "lead_owner_id",
        "owner_role",
        "owner_department",
        "owner_is_active",
        *TASK_COUNTS,
        *(
            name
            for name in account_features_df.columns
            if name not in recency_cols.values()
        ),
        *DAY_COUNTS,
        *recency_cols,
        CONVERTED,
    )


def build_account_history_at_creation(
    leads: DataFrame, accounts: DataFrame, contacts: DataFrame, events: DataFrame
) -> DataFrame:
    """For each raw lead, summarize its account's contacts and events from before the lead's creation date.

    This is an as-of join without fan-out: each account gets a timeline of running totals with one row per active day,
    and each lead is equi-joined to the row for its creation date. A timeline's length is bounded by the date range.
    """
    created_date_expr = to_date("created_date")
    matched_df = with_matched_account(
        project(leads, "company", lead_id="id", day=created_date_expr), accounts
    )
    matched_df = checkpoint(matched_df.select(LEAD_ID, "account_id", "day"))
    activity_df = union_all(
        [
            project(
                deduplicate_by_id(contacts),
                "account_id",
                day=created_date_expr,
                contact="1",
            ),
            project(
                deduplicate_by_id(events),
                account_id="what_id",
                day=created_date_expr,
                event="1",
            ),
            project(matched_df, "account_id", "day", lead="1"),
        ]
    ).filter("account_id IS NOT NULL AND day IS NOT NULL")
    daily_counts_df = aggregate_by(
        activity_df,
        "account_id",
        "day",
        contacts="count(contact)",
        events="count(event)",
        leads="count(lead)",
    )
    prior_days_window = "OVER (PARTITION BY account_id ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    timeline_df = project(
        daily_counts_df,
        "account_id",
        "day",
        "leads",
        earlier_contact_count=f"sum(contacts) {prior_days_window}",
        earlier_event_count=f"sum(events) {prior_days_window}",
        last_event=f"max(IF(events > 0, day, NULL)) {prior_days_window}",
    )
    return project(
        lookup_join(
            matched_df,
            timeline_df.filter("leads > 0"),
            ["account_id", "day"],
            [LEAD_ID],
        ),
        LEAD_ID,
        "account_id",
        earlier_contact_count="coalesce(earlier_contact_count, 0)",
        earlier_event_count="coalesce(earlier_event_count, 0)",
        days_since_earlier_event=days_between("last_event", "day"),
    )


def _count_meetings(events: DataFrame, group_key: str) -> DataFrame:
    count_exprs = {
        name: f"count_if(lower(type) = {literal(kind)})"
        for name, kind in MEETING_TYPES.items()
    }
    return aggregate_by(
        events,
        group_key,
        event="count(*)",
        **count_exprs,
        day=f"max({to_date('created_date')})",
    )


def _with_meeting_rollups(
    accounts: DataFrame, contacts: DataFrame, events: DataFrame
) -> DataFrame:
    joined_df = accounts.join(
        aggregate_account_events(events), "account_id", "left"
    ).join(aggregate_contact_events(events, contacts), "account_id", "left")
    return project(
        joined_df,
        *accounts.columns,
        **{name: f"coalesce({name}, 0)" for name in (*DIRECT_COUNTS, *CONTACT_COUNTS)},
        **{
            name: name
            for name in ("last_account_event_date", "last_contact_event_date")
        },
    )
