import datetime

import pytest

from leadsieve.columns import CONVERTED, FEATURES, TASK_COUNTS
from leadsieve.errors import MissingColumnError
from leadsieve.operators.activity import task_rollup
from leadsieve.operators.cleaning import clean_events, latest_versions
from leadsieve.operators.features import complete_features, feature_table
from leadsieve.operators.master import (
    CONVERSION_ID_COLUMNS,
    PII_COLUMNS,
    lead_master,
    model_ready,
)
from leadsieve.sources.schemas import EVENTS, LEADS, TASKS, USERS
from leadsieve.sources.tables import create_local_table
from tests.support import make_raw_table, collect_sorted_rows


@pytest.fixture(scope="module")
def crm(spark):
    leads = make_raw_table(
        spark,
        LEADS,
        {
            "id": "busy",
            "created_date": "2024-01-01",
            "owner_id": "late hire",
            "is_converted": "Yes",
        },
        {"id": "new", "created_date": "2024-01-10", "owner_id": "nobody"},
        {
            "id": "undated",
            "created_date": "TBD",
            "owner_id": "late hire",
            "is_converted": "0",
        },
    )
    tasks = make_raw_table(
        spark,
        TASKS,
        {
            "who_id": "busy",
            "is_closed": "true",
            "priority": "High",
            "created_date": "2023-12-28",
        },
        {
            "who_id": "busy",
            "is_closed": "false",
            "priority": "HIGH",
            "activity_date": "2024-01-08",
        },
        {"who_id": "busy", "priority": " high", "created_date": "2024-02-30"},
        {"who_id": "busy", "is_closed": "y"},
        {"who_id": None},
    )
    return (
        leads,
        task_rollup(tasks),
        make_raw_table(spark, USERS, {"id": "late hire", "hire_date": "2024-01-04"}),
    )


def test_lead_master_counts_all_task_rows_and_keeps_signed_date_diffs(crm):
    columns = (
        "lead_id",
        *TASK_COUNTS,
        "lead_age_days",
        "owner_tenure_days",
        "days_since_last_task_activity",
        CONVERTED,
    )
    assert collect_sorted_rows(lead_master(*crm), *columns) == [
        ("busy", 4, 3, 1, 2, 9, -3, -7, 1),
        ("new", 0, 0, 0, 0, 0, None, None, None),
        ("undated", 0, 0, 0, 0, None, None, None, 0),
    ]


def test_lead_age_uses_as_of_date(crm):
    assert collect_sorted_rows(
        lead_master(*crm, as_of=datetime.date(2024, 1, 11)), "lead_age_days"
    ) == [(None,), (1,), (10,)]


def test_pii_is_opt_in_and_excluded_from_model_input(crm):
    master_with_pii_df = lead_master(*crm, keep_personal=True)
    assert set(master_with_pii_df.columns) - set(lead_master(*crm).columns) == set(
        PII_COLUMNS
    )
    model_input_df = model_ready(master_with_pii_df)
    assert not {*PII_COLUMNS, *CONVERSION_ID_COLUMNS, "owner_is_active"} & set(
        model_input_df.columns
    )
    assert (
        "date" not in dict(model_input_df.dtypes).values()
        and model_input_df.columns[-1] == CONVERTED
    )
    custom_input_df = model_ready(
        master_with_pii_df, keep_owner_id=False, keep_owner_is_active=True
    )
    assert set(custom_input_df.columns) ^ set(model_input_df.columns) == {
        "lead_owner_id",
        "owner_is_active",
    }


@pytest.mark.parametrize("step", [model_ready, feature_table])
def test_missing_label_column_raises(crm, step):
    with pytest.raises(MissingColumnError, match=CONVERTED):
        step(lead_master(*crm).drop(CONVERTED))


@pytest.mark.parametrize(("signed", "gap"), [(False, 0), (True, -7)])
def test_ratio_velocity_and_recency_features(crm, signed, gap):
    busy_lead, new_lead, _ = (
        feature_table(lead_master(*crm), signed_task_gaps=signed)
        .orderBy("lead_id")
        .collect()
    )
    assert (
        busy_lead.open_task_ratio,
        busy_lead.task_velocity,
        busy_lead.high_priority_velocity,
    ) == (0.75, 0.4, 0.2)
    assert (
        busy_lead.task_count_per_owner_day,
        busy_lead.task_count_per_owner_day_clean,
    ) == (-2, 4)
    assert busy_lead.days_since_last_task_activity == gap
    assert (
        busy_lead.task_activity_recency_score,
        busy_lead.task_created_recency_score,
    ) == (1, 0.2)
    assert (
        new_lead.open_task_ratio,
        new_lead.task_created_recency_score,
        new_lead.task_count_per_owner_day_clean,
    ) == (0, 0, None)


@pytest.mark.parametrize(
    ("given", "completed"), [((None, "many"), [0.4, 0.4]), (("7", None), [7, 0])]
)
def test_feature_is_derived_only_if_column_has_no_valid_values(spark, given, completed):
    schema = "id int, task_count string, lead_age_days string, task_velocity string"
    df = create_local_table(
        spark,
        [(index, "4", "9", velocity) for index, velocity in enumerate(given)],
        schema,
    )
    assert collect_sorted_rows(complete_features(df), "id", "task_velocity") == list(
        enumerate(completed)
    )


def test_complete_features_counts_days_from_latest_date_and_fills_nulls(spark):
    schema = "id int, last_task_activity_date string, task_count bigint, lead_age_days string"
    df = create_local_table(
        spark,
        [
            (1, "2024-01-10", 3, "-1"),
            (2, "2024-01-03", 3, None),
            (3, "soon", None, "1"),
        ],
        schema,
    )
    features_df = complete_features(df)
    actual = collect_sorted_rows(
        features_df, "id", "days_since_last_task_activity", "task_velocity"
    )
    assert actual == [(1, 0, 0), (2, 7, 3), (3, 0, 0)]
    assert features_df.select(*FEATURES).dropna().count() == 3


def test_event_duration_ignores_daylight_saving(spark):
    time_ranges = {
        "spring": ("01:30:00", "03:30:59"),
        "backwards": ("03:00:01", "03:00:00"),
    }
    events = [
        {
            "id": event_id,
            "start_datetime": f"2024-03-10T{start}",
            "end_datetime": f"2024-03-10T{end}",
        }
        for event_id, (start, end) in time_ranges.items()
    ]
    cleaned_df = clean_events(make_raw_table(spark, EVENTS, *events, *events))
    assert collect_sorted_rows(cleaned_df, "event_id", "duration_minutes") == [
        ("backwards", None),
        ("spring", 120),
    ]


def test_deduplication_keeps_latest_row_without_merging_fields(spark):
    monday = datetime.datetime(2024, 1, 1)
    tuesday = datetime.datetime(2024, 1, 2)
    tasks = make_raw_table(
        spark,
        TASKS,
        {"id": "a", "exported_at": monday, "subject": "z", "status": "old"},
        {"id": "a", "exported_at": tuesday, "subject": None, "status": "lower"},
        {"id": "a", "exported_at": tuesday, "subject": "b", "status": None},
    )
    assert collect_sorted_rows(
        latest_versions(tasks, "copies"), "subject", "status", "copies"
    ) == [("b", None, 3)]
