"""Task and meeting history, reduced per person.

Every aggregate here is partial: a catch-all person with a large share of the history reaches the shuffle as
one row per task, or spread by record id where distinct records are counted.
"""

from pyspark.sql import DataFrame

from leadsieve.columns import LEAD_ID, TASK_COUNTS, TASK_DATES
from leadsieve.functions.expressions import case_when, literal, project, aggregate_by
from leadsieve.functions.parsing import is_true, to_date
from leadsieve.operators.cleaning import clean_events

# The first three characters of a record id name its entity.
PERSON_TYPES = {"00Q": "lead", "003": "contact"}

IS_CLOSED = is_true("is_closed")
IS_HIGH_PRIORITY = "lower(priority) = 'high'"

# Combines the rollups of separate sets of tasks.
ROLLUP_AGGREGATIONS = {
    **{count: f"sum({count})" for count in TASK_COUNTS},
    **{date: f"max({date})" for date in TASK_DATES},
}


def task_rollup(
    tasks: DataFrame, person: str = "who_id", is_closed: str = IS_CLOSED
) -> DataFrame:
    """Task counts and latest dates per person. Every row counts, and a task that is not closed is open.

    ``tasks`` may be a stream.
    """
    facts = project(
        tasks.filter(f"{person} IS NOT NULL"),
        lead_id=person,
        closed=is_closed,
        urgent=IS_HIGH_PRIORITY,
        created=to_date("created_date"),
        due=to_date("activity_date"),
    )
    return aggregate_by(
        facts,
        LEAD_ID,
        task_count="count(*)",
        open_task_count="count(*) - count_if(closed)",
        closed_task_count="count_if(closed)",
        high_priority_task_count="count_if(urgent)",
        last_task_created_date="max(created)",
        last_task_activity_date="max(due)",
    )


def summarize_activity(tasks: DataFrame, events: DataFrame) -> DataFrame:
    """Distinct tasks, meetings, meeting minutes and active days per lead or contact.

    One row of each task is marked in a sort. Counting distinct ids beside distinct days would instead copy every row
    for each count, and hold nearly all the copies of an input split in one hash table.
    """
    dated = project(
        tasks.filter("who_id IS NOT NULL"), "who_id", "id", day=to_date("created_date")
    )
    # Ids start alike, so a leading hash spares the sort most comparisons of text.
    copy = (
        "row_number() OVER (PARTITION BY xxhash64(who_id, id), who_id, id ORDER BY day)"
    )
    task_rows = project(
        dated, "who_id", "day", is_new_task=f"id IS NOT NULL AND {copy} = 1"
    )
    meetings = project(
        clean_events(events),
        who_id="event_who_id",
        day="event_created_date",
        minutes="coalesce(duration_minutes, 0)",
    )
    history = task_rows.unionByName(meetings, allowMissingColumns=True).filter(
        "who_id IS NOT NULL"
    )
    by_prefix = [
        (f"startswith(who_id, {literal(prefix)})", literal(kind))
        for prefix, kind in PERSON_TYPES.items()
    ]
    return aggregate_by(
        history,
        "who_id",
        person_type=case_when(by_prefix, "'other'"),
        task_count="count_if(is_new_task)",
        event_count="count(minutes)",
        meeting_minutes="coalesce(sum(minutes), 0)",
        active_days="count(DISTINCT day)",
        first_activity_date="min(day)",
        last_activity_date="max(day)",
    )
