from itertools import zip_longest

import pytest

from leadsieve.errors import InputError
from leadsieve.operators.date_inference import (
    COMMON_TIMESTAMP_FORMATS,
    COMMON_DATE_FORMATS,
    InferredDateFormats,
)
from leadsieve.operators.dates import DateStandard
from leadsieve.sources.schemas import EVENTS
from tests.support import get_executed_plan, make_raw_table, collect_sorted_rows


def run_date_inference(spark, odds=20, **columns):
    """Infer date formats and return {column: {raw value: (standardized value, verdict)}}.

    Also assert that standardizing the table produces the same values without a shuffle.
    """
    rows = [
        {"id": str(index), **dict(zip(columns, values))}
        for index, values in enumerate(zip_longest(*columns.values()))
    ]
    events = make_raw_table(spark, EVENTS, *rows)
    inferred_formats = InferredDateFormats(
        {EVENTS: events},
        DateStandard.of(spark, COMMON_DATE_FORMATS, COMMON_TIMESTAMP_FORMATS),
        odds,
    )
    results = {name: {} for name in columns}
    for row in inferred_formats.readings().collect():
        results[row.column_name][row.raw_value] = row.standard_value, row.verdict
    standardized_df = inferred_formats.standardize(events, EVENTS)
    expected = [
        (row["id"], *(results[name].get(row[name], [None])[0] for name in columns))
        for row in rows
    ]
    assert collect_sorted_rows(standardized_df, "id", *columns) == sorted(
        expected
    ) and "Exchange" not in get_executed_plan(standardized_df)
    return results


def test_day_month_order_is_inferred_per_column(spark):
    results = run_date_inference(
        spark,
        start_datetime=["03/04/2024 09:30", "03/14/2024 09:30"],
        end_datetime=["03/04/2024 09:30", "14/03/2024 9:30"],
        created_date=["03/04/2024", "05/05/2024"],
    )
    assert results["start_datetime"]["03/04/2024 09:30"] == (
        "2024-03-04T09:30:00",
        "inferred",
    )
    assert results["end_datetime"]["03/04/2024 09:30"] == (
        "2024-04-03T09:30:00",
        "inferred",
    )
    assert results["created_date"] == {
        "03/04/2024": (None, "ambiguous"),
        "05/05/2024": ("2024-05-05", "certain"),
    }


@pytest.mark.parametrize(
    ("witnesses", "reading"),
    [(3, ("2024-03-04", "inferred")), (2, (None, "ambiguous"))],
)
def test_dominant_format_is_inferred_only_when_odds_threshold_is_met(
    spark, witnesses, reading
):
    results = run_date_inference(
        spark,
        odds=3,
        created_date=["3/4/2024", "25/12/2024", *["3/14/2024"] * witnesses],
    )["created_date"]
    assert results.pop("3/4/2024") == reading
    assert results == {
        "25/12/2024": ("2024-12-25", "certain"),
        "3/14/2024": ("2024-03-14", "certain"),
    }


def test_handles_other_formats_malformed_values_and_empty_tables(spark):
    valid_dates = ["2024-03-04", "4.3.2024", "2024/3/4", "Mar 4, 2024", "04 Mar 2024"]
    malformed_dates = ["13/13/2024", "2024-02-30", " 3/4/2024", "", "9" * 100_000]
    results = run_date_inference(
        spark,
        created_date=[*valid_dates, *malformed_dates, None],
        start_datetime=["2024-03-04T01:00:00+02:00"],
    )
    certain = dict.fromkeys(valid_dates, ("2024-03-04", "certain"))
    unreadable = dict.fromkeys(malformed_dates, (None, "unreadable"))
    assert results["created_date"] == certain | unreadable
    assert list(results["start_datetime"].values()) == [
        ("2024-03-03T23:00:00", "certain")
    ]
    assert run_date_inference(spark, created_date=[]) == {"created_date": {}}
    with pytest.raises(InputError, match="odds"):
        run_date_inference(spark, odds=1, created_date=valid_dates)
