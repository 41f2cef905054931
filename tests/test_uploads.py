import itertools

import pyarrow.parquet as pq
import pytest

from leadsieve.errors import InputError
from leadsieve.operators.headers import ALIASES, get_canonical_name
from leadsieve.operators.uploads import UploadBundle
from leadsieve.plans import uploads
from leadsieve.plans.sql import load_query
from leadsieve.sources.tables import create_local_table
from tests.support import assert_matches_sql, read_report, collect_sorted_rows, run_sql


def make_upload_bundle(spark, roles=None, **files: list[str | None]) -> UploadBundle:
    records = [
        (name, line_no, line)
        for name, lines in files.items()
        for line_no, line in enumerate(lines, start=1)
    ]
    return UploadBundle(
        create_local_table(
            spark, records, "file_name string, line_no bigint, line string"
        ),
        roles,
    )


def test_intake_classifies_files_as_usable_empty_or_unreadable(spark):
    bundle = make_upload_bundle(
        spark,
        roles={"lead_tasks": "task"},
        lead_tasks=[None, "", '"a,b", c', "1", "", '"1"x,"2"'],
        Opp_leads=["id"],
        report=["a", "1,2"],
        contacts=["a", '"1'],
        blank=["", None],
    )
    assert collect_sorted_rows(bundle.intake_summary()) == [
        ("Opp_leads", "opportunity", "empty", 0, 1, "id"),
        ("blank", "unknown", "unreadable", None, None, None),
        ("contacts", "contact", "unreadable", None, None, None),
        ("lead_tasks", "task", "usable", 2, 2, "a,b,  c"),
        ("report", "user", "unreadable", None, None, None),
    ]
    with pytest.raises(InputError, match="no usable file"):
        bundle.joined()


def test_header_mapping_matches_canonical_column_names(spark):
    headers = [
        "Lead Status",
        "Assigned-To",
        " I.D. ",
        "\xa0Größe ",
        "",
        *map(str.upper, ALIASES),
    ]
    mapping_df = make_upload_bundle(
        spark, accounts=[",".join(headers), "1"], other=[",".join(headers), "1"]
    ).header_mapping()
    mapped_names = [row[-1] for row in collect_sorted_rows(mapping_df)]
    assert mapped_names[:5] == ["status", "lead_owner_id", "account_id", "Größe", ""]
    assert mapped_names == [
        get_canonical_name(header, role)
        for role in ("account", "unknown")
        for header in headers
    ]


def test_files_are_unioned_by_name_and_aliases_coalesced_left_to_right(
    spark, either_size
):
    bundle = make_upload_bundle(
        spark,
        leads_1=[
            "id,Source,Channel,Name",
            '1,"N/A",Web,not the name',
            "2,Event,Web",
            "3",
        ],
        leads_2=["name,line_no,_order,a.`b`,ID", '" x ""y""",7,8,9,4'],
    )
    leads_df = bundle.table("lead")
    assert collect_sorted_rows(
        leads_df, "lead_id", "line_no", "lead_source", "name"
    ) == [
        ("1", 2, "Web", None),
        ("2", 3, "Event", None),
        ("3", 4, None, None),
        ("4", 2, None, ' x "y"'),
    ]
    assert {"input_Name", "input_line_no", "input__order", "a.`b`"} < set(
        leads_df.columns
    )


def test_closed_task_count_falls_back_to_status_only_if_no_row_has_closed_flag(spark):
    status_lines = ["who_id,status", "a,Completed", "a,Deferred", "a,Incomplete"]
    assert collect_sorted_rows(
        make_upload_bundle(spark, tasks=status_lines).task_rollup(), "closed_task_count"
    ) == [(2,)]
    bundle_with_flag = make_upload_bundle(
        spark, tasks=status_lines, more_tasks=["who_id,is_closed", ",Y"]
    )
    assert collect_sorted_rows(bundle_with_flag.task_rollup(), "closed_task_count") == [
        (0,)
    ]
    assert (
        make_upload_bundle(spark, tasks=["subject", "call"]).task_rollup().count() == 0
    )
    assert make_upload_bundle(spark, leads=["id", "1"]).task_rollup().count() == 0


def test_joins_do_not_fan_out_or_overwrite_primary_columns(spark, either_size):
    bundle = make_upload_bundle(
        spark,
        leads=["who_id,tasks,rep,account_id", "a,99,u,x", "b,,,"],
        tasks=["lead_id,who_id", "a,b", "a,b"],
        users_2=["id,role", "u,SDR"],
        users_1=["id,role,owner_department", "u,AE,", "u,BDR,Sales", ",Director,Board"],
        accounts=["id,name,stage", "x,Acme,Open", "x,Other,Open"],
    )
    columns = (
        "who_id",
        "task_count",
        "task_count_task",
        "owner_role",
        "owner_department_user",
        "name_account",
        "status",
    )
    assert collect_sorted_rows(bundle.scoring_input(), *columns) == [
        ("a", "99", 2, "AE", None, "Acme", "Open"),
        ("b", *[None] * 6),
    ]


def test_scoring_directory_with_mixed_line_endings_matches_reference_sql(
    spark, small_dir, tmp_path
):
    records = run_sql("FROM upload_lines ORDER BY file_name, line_no", small_dir)
    line_endings = ["\n", "\r", "\r\n"] * 99
    (tmp_path / "upload").mkdir()
    for (name, lines), newline in zip(
        itertools.groupby(records.to_pylist(), lambda record: record["file_name"]),
        line_endings,
    ):
        (tmp_path / "upload" / name).write_bytes(
            "".join(record["line"] + newline for record in lines).encode()
        )
    line_no_expr = (
        "row_number() OVER (PARTITION BY file_name ORDER BY line_no) AS line_no"
    )
    non_empty_lines = run_sql(
        f"SELECT * REPLACE ({line_no_expr}) FROM upload_lines WHERE line != ''",
        small_dir,
    )
    pq.write_table(non_empty_lines, tmp_path / "upload_lines.parquet")
    ranked_df = uploads.score_upload_bundle(
        spark, str(tmp_path / "upload"), str(tmp_path)
    )
    assert_matches_sql(ranked_df, load_query("upload_ranking"), str(tmp_path))
    assert [int(row["rank"]) for row in read_report(tmp_path / "ranked_leads")] == list(
        range(1, ranked_df.count() + 1)
    )
    assert {row["state"] for row in read_report(tmp_path / "intake_summary")} == {
        "usable",
        "empty",
        "unreadable",
    }


def test_primary_column_keeps_its_values_on_name_collision(spark, tmp_path):
    (tmp_path / "leads.csv").write_text(
        "id,account_id,name_account\n1,x,mine\n2,unknown,also mine\n"
    )
    (tmp_path / "accounts.csv").write_text("id,name\nx,Acme\n")
    joined_df = uploads.open_bundle(spark, str(tmp_path)).joined()
    assert collect_sorted_rows(joined_df, "name_account", "account_name_account") == [
        ("also mine", None),
        ("mine", "Acme"),
    ]
    assert collect_sorted_rows(
        uploads.upload_auto_join(spark, str(tmp_path)), "lead_id", "name_account"
    ) == [
        ("1", "Acme"),
        ("2", None),
    ]


def test_underscore_prefixed_files_are_previewed_or_reported_as_skipped(
    spark, tmp_path
):
    (tmp_path / "_more_leads.csv").write_text('id,Note,Note\n\n1," a,\nb",NA\n2\n3\n')
    (tmp_path / "_no_leads.csv").touch()
    assert collect_sorted_rows(
        uploads.upload_preview(spark, str(tmp_path), str(tmp_path / "out"), size=2)
    ) == [
        ("_more_leads.csv", 1, 2, 1, "id", "1"),
        ("_more_leads.csv", 1, 2, 2, "Note", " a,\nb"),
        ("_more_leads.csv", 1, 2, 3, "Note", None),
        ("_more_leads.csv", 2, 3, 1, "id", "2"),
        ("_more_leads.csv", 2, 3, 2, "Note", None),
        ("_more_leads.csv", 2, 3, 3, "Note", None),
    ]
    assert read_report(tmp_path / "out/skipped_files") == [
        {"file_name": "_no_leads.csv", "state": "unreadable"}
    ]


def test_malformed_files_are_reported_as_unreadable_without_failing(spark, tmp_path):
    # The file contents are synthetic test data.
    (tmp_path / "wide.csv").write_text("a\n" + "1," * 50_000)
    (tmp_path / "binary.csv").write_bytes(bytes(range(256)) * 50)
    (tmp_path / "leads.csv").write_bytes(b"id,name\r1,Ana\r2,Ben\r")
    assert collect_sorted_rows(
        uploads.upload_intake_summary(spark, str(tmp_path)),
        "file_name",
        "state",
        "row_count",
    ) == [
        ("binary.csv", "unreadable", None),
        ("leads.csv", "usable", 2),
        ("wide.csv", "unreadable", None),
    ]
