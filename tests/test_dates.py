import pytest

from leadsieve.errors import InputError
from leadsieve.operators.dates import DateStandard
from leadsieve.plans import lead_lists, uploads
from leadsieve.sources.schemas import EVENTS
from tests.support import make_raw_table, collect_sorted_rows, session_options

DATE_CASES = {
    "2024-03-14": "2024-03-14",
    "03/14/2024": "2024-03-14",
    "02/29/2024": "2024-02-29",
    "0001-01-01": "0001-01-01",
    "10/10/1582": "1582-10-10",
    **dict.fromkeys(
        [
            "02/29/2023",
            "14/03/2024",
            "3/14/2024",
            " 2024-03-14",
            "2024-03-14\n",
            "0000-01-01",
            "",
            "TBD",
        ]
    ),
    **dict.fromkeys(["12024-03-14", "２０２４-03-14", "2024-03-14T00:00:00", None]),
}
TIMESTAMP_CASES = {
    "2024-03-10T02:30:00": "2024-03-10T02:30:00",
    "11/03/2024 01:30:00": "2024-11-03T01:30:00",
    "2024-03-10T02:30:00Z": "2024-03-10T02:30:00",
    "2024-01-01T01:15:00+05:45": "2023-12-31T19:30:00",
    "2024-02-28T23:59:59-18:00": "2024-02-29T17:59:59",
    **dict.fromkeys(
        [
            "2024-01-01T24:00:00",
            "2024-01-01T23:59:60",
            "2024-01-01t10:00:00",
            "2024-01-01T10:00:00z",
        ]
    ),
    **dict.fromkeys(
        [
            "2024-01-01T10:00:00+18:01",
            "2024-01-01T10:00:00+0100",
            "2024-02-30T10:00:00Z",
            "2024-01-01",
        ]
    ),
    **dict.fromkeys(["9999-12-31T23:00:00-05:00", "0001-01-01T00:00:00+01:00"]),
}


def standardized(spark, column, raw_values, **options):
    events = make_raw_table(
        spark, EVENTS, *({"subject": value, column: value} for value in raw_values)
    )
    return dict(
        DateStandard.of(spark, **options)
        .standardize(events, EVENTS)
        .select("subject", column)
        .collect()
    )


@pytest.mark.parametrize("session_zone", ["America/New_York", "Pacific/Kiritimati"])
def test_parsing_is_strict_and_independent_of_session_time_zone(spark, session_zone):
    with session_options(spark, {"spark.sql.session.timeZone": session_zone}):
        assert standardized(spark, "created_date", DATE_CASES) == DATE_CASES
        assert standardized(spark, "start_datetime", TIMESTAMP_CASES) == TIMESTAMP_CASES


def test_uses_first_format_that_yields_valid_date(spark):
    formats = [
        "day_first=dd/MM/yyyy",
        "us=M/d/yyyy",
        "worded=MMM d, yyyy",
        "stamp=yyyy-MM-dd'T'HH:mm:ssXXX",
    ]
    expected = {
        "03/04/2024": "2024-04-03",
        "03/14/2024": "2024-03-14",
        "3/4/2024": "2024-03-04",
    }
    expected |= {
        "Mar 4, 2024": "2024-03-04",
        "MAR 4, 2024": None,
        "2024-03-04T23:00:00-08:00": "2024-03-04",
    }
    assert standardized(spark, "created_date", expected, dates=formats) == expected


def test_only_zone_aware_timestamps_are_converted_to_target_zone(spark):
    formats = [
        "api=yyyy-MM-dd'T'HH:mm:ss.SSSXX",
        "berlin=dd.MM.yyyy HH:mm@Europe/Berlin",
        "desk=M/d/yyyy h:mm a",
    ]
    expected = {
        "2024-07-01T12:00:00.999+0000": "2024-07-01T08:00:00",
        "2024-01-01T12:00:00.000+0000": "2024-01-01T07:00:00",
        "20.03.2024 12:00": "2024-03-20T07:00:00",
        "20.04.2024 12:00": "2024-04-20T06:00:00",
        "3/10/2024 2:30 AM": "2024-03-10T02:30:00",
        "3/10/2024 12:05 AM": "2024-03-10T00:05:00",
    }
    assert (
        standardized(
            spark, "end_datetime", expected, clocks=formats, zone="America/New_York"
        )
        == expected
    )


@pytest.mark.parametrize(
    "options",
    [
        {"dates": []},
        {"dates": ["yyyy-MM-dd"]},
        {"dates": ["a=YYYY-MM-DD"]},
        {"dates": ["a=MM/dd"]},
        {"dates": ["a=yyyyMMdd", "a=ddMMyyyy"]},
        {"clocks": ["a=yyyy-MM-dd hh:mm"]},
        {"clocks": ["a=yyyy-MM-dd HH:mm@Nowhere"]},
        {"zone": "Mars/Olympus"},
    ],
)
def test_invalid_formats_and_time_zones_fail_fast(spark, options):
    with pytest.raises(InputError):
        DateStandard.of(spark, **options)


def test_lead_lists_and_uploads_accept_named_date_formats(spark, tmp_path):
    (tmp_path / "leads.csv").write_text(
        "id,last_task_created_date\na,2024-03-20\nb,03/14/2024\nc,TBD\n"
    )
    (tmp_path / "tasks.csv").write_text(
        "lead_id,activity_date\na,2024-03-01\na,03/14/2024\n"
    )
    scored_df = lead_lists.score_lead_file(
        spark, str(tmp_path / "leads.csv"), date_formats=["us=MM/dd/yyyy"]
    )
    assert collect_sorted_rows(
        scored_df,
        "lead_id",
        "string(last_task_created_date)",
        "days_since_last_task_created",
    ) == [
        ("a", "2024-03-20", 0),
        ("b", "2024-03-14", 6),
        ("c", None, 0),
    ]
    for formats, latest_date in (([], "2024-03-01"), (["us=MM/dd/yyyy"], "2024-03-14")):
        rollup_df = uploads.open_bundle(
            spark, str(tmp_path), date_formats=formats
        ).task_rollup()
        assert collect_sorted_rows(rollup_df, "string(last_task_activity_date)") == [
            (latest_date,)
        ]
